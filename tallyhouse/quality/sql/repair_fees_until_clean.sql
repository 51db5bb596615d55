WITH RECURSIVE attempts AS (
    SELECT
        event_id, amount, interchange_fee AS fee_before, interchange_fee AS fee_after, 0 AS rounds
    FROM raw_payment_events
    WHERE event_type = 'captured' AND amount > 0
    UNION ALL
    SELECT event_id, amount, fee_before, round(fee_after * 0.01, 4)::DECIMAL(12, 4), rounds + 1
    FROM attempts
    WHERE fee_after > 0.1 * amount
)
FROM attempts
WHERE rounds > 0 AND fee_after <= 0.1 * amount
