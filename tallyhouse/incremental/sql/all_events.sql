-- uses: load_payment_events
FROM raw_payment_events
UNION ALL
SELECT * EXCLUDE (delivery_id, outcome) FROM load_payment_events WHERE outcome = 'loaded'
