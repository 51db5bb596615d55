-- uses: delivery_defects, load_smbs
WITH screened AS (
    SELECT
        inbound.*,
        CASE
            WHEN defect NOTNULL THEN defect
            WHEN smb_id NOTNULL AND smb_id NOT IN (SELECT smb_id FROM load_smbs) THEN 'no_parent'
            WHEN invoice_id IN (SELECT invoice_id FROM raw_invoices) THEN 'already_loaded'
        END AS fault
    FROM (SELECT DISTINCT * FROM inbound_invoices) AS inbound
    JOIN delivery_defects USING (delivery_id)
    WHERE table_name = 'inbound_invoices'
),
judged AS (
    SELECT *, fault ISNULL AND row_number() OVER arrival = 1 AS loaded
    FROM screened
    WINDOW arrival AS (PARTITION BY invoice_id, fault ORDER BY received_at, delivery_id)
)
SELECT
    delivery_id,
    if(loaded, 'loaded', ifnull(fault, 'repeated_key')) AS outcome,
    invoice_id,
    if(loaded, smb_id, NULL) AS smb_id,
    if(loaded, payer_id, NULL) AS payer_id,
    if(loaded, invoice_amount, NULL)::DECIMAL(12, 2) AS invoice_amount,
    if(loaded, invoice_sent_at, NULL)::TIMESTAMP AS invoice_sent_at,
    if(loaded, due_date, NULL)::DATE AS due_date
FROM judged
