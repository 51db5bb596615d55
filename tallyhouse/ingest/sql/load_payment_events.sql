-- uses: delivery_defects, known_invoice_ids
WITH screened AS (
    SELECT
        inbound.*,
        CASE
            WHEN defect NOTNULL THEN defect
            WHEN invoice_id NOTNULL AND invoice_id NOT IN (FROM known_invoice_ids) THEN 'no_parent'
            WHEN event_id IN (SELECT event_id FROM raw_payment_events) THEN 'already_loaded'
        END AS fault
    FROM (SELECT DISTINCT * FROM inbound_payment_events) AS inbound
    JOIN delivery_defects USING (delivery_id)
    WHERE table_name = 'inbound_payment_events'
),
judged AS (
    SELECT *, fault ISNULL AND row_number() OVER arrival = 1 AS loaded
    FROM screened
    WINDOW arrival AS (PARTITION BY event_id, fault ORDER BY received_at, delivery_id)
)
SELECT
    delivery_id,
    if(loaded, 'loaded', ifnull(fault, 'repeated_key')) AS outcome,
    event_id,
    if(loaded, invoice_id, NULL) AS invoice_id,
    if(loaded, smb_id, NULL) AS smb_id,
    if(loaded, virtual_card_id, NULL) AS virtual_card_id,
    if(loaded, event_type, NULL) AS event_type,
    if(loaded, event_ts, NULL)::TIMESTAMP AS event_ts,
    if(loaded, amount, NULL)::DECIMAL(12, 2) AS amount,
    if(loaded, interchange_fee, NULL)::DECIMAL(12, 4) AS interchange_fee,
    if(loaded, decline_reason, NULL) AS decline_reason,
    if(loaded, chargeback_reason, NULL) AS chargeback_reason
FROM judged
