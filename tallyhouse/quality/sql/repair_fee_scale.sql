SELECT * REPLACE (
    if(was_repaired, round(interchange_fee * 0.01, 4), interchange_fee)::DECIMAL(12, 4)
        AS interchange_fee
)
FROM (
    SELECT
        *,
        (event_type = 'captured' AND amount > 0 AND interchange_fee > 0.1 * amount) IS TRUE
            AS was_repaired
    FROM raw_payment_events
)
