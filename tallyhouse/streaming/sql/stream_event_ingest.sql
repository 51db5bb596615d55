-- uses: delivery_defects
WITH earliest AS MATERIALIZED (
    SELECT inbound.* EXCLUDE (delivery_id, received_at), delivery_id
    FROM inbound_payment_events AS inbound
    JOIN delivery_defects USING (delivery_id)
    ANTI JOIN raw_payment_events USING (event_id)
    WHERE table_name = 'inbound_payment_events' AND defect ISNULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, delivery_id) = 1
)
SELECT * RENAME (was_repaired AS fee_repaired)
FROM (
    WITH raw_payment_events AS (
        SELECT * REPLACE (
            event_ts::TIMESTAMP AS event_ts,
            amount::DECIMAL(12, 2) AS amount,
            interchange_fee::DECIMAL(12, 4) AS interchange_fee
        )
        FROM earliest
    )
    FROM (${repair_fee_scale})
)
