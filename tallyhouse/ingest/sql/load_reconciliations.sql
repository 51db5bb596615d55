-- uses: delivery_defects, known_invoice_ids
WITH screened AS (
    SELECT
        inbound.*,
        CASE
            WHEN defect NOTNULL THEN defect
            WHEN invoice_id NOTNULL AND invoice_id NOT IN (FROM known_invoice_ids) THEN 'no_parent'
            WHEN reconciliation_id IN (SELECT reconciliation_id FROM raw_reconciliations)
                THEN 'already_loaded'
        END AS fault
    FROM (SELECT DISTINCT * FROM inbound_reconciliations) AS inbound
    JOIN delivery_defects USING (delivery_id)
    WHERE table_name = 'inbound_reconciliations'
),
judged AS (
    SELECT *, fault ISNULL AND row_number() OVER arrival = 1 AS loaded
    FROM screened
    WINDOW arrival AS (PARTITION BY reconciliation_id, fault ORDER BY received_at, delivery_id)
)
SELECT
    delivery_id,
    if(loaded, 'loaded', ifnull(fault, 'repeated_key')) AS outcome,
    reconciliation_id,
    if(loaded, invoice_id, NULL) AS invoice_id,
    if(loaded, payment_amount_received, NULL)::DECIMAL(12, 2) AS payment_amount_received,
    if(loaded, reconciled_at, NULL)::TIMESTAMP AS reconciled_at,
    if(loaded, reconciliation_status, NULL) AS reconciliation_status,
    if(loaded, source_system, NULL) AS source_system
FROM judged
