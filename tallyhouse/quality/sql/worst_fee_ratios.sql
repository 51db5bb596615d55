SELECT
    event_id, invoice_id, amount, interchange_fee,
    round((interchange_fee * 10000)::BIGINT * 1000 // (amount * 100)::BIGINT * 0.001, 2)
        ::DECIMAL(16, 2) AS fee_pct
FROM raw_payment_events
WHERE event_type = 'captured' AND amount > 0 AND interchange_fee > 0.1 * amount
ORDER BY fee_pct DESC, event_id
LIMIT 5
