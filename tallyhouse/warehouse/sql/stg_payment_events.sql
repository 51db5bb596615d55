SELECT * REPLACE (lower(event_type) AS event_type)
FROM raw_payment_events
