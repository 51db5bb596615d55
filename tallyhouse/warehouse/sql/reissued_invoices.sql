SELECT invoice_id
FROM raw_payment_events
WHERE invoice_id NOTNULL AND lower(event_type) = 'reissued'
GROUP BY invoice_id
