SELECT
    event_id, invoice_id, amount, event_ts,
    row_number() OVER (ORDER BY event_ts, event_id) AS position
FROM raw_payment_events
WHERE event_type = 'captured'
