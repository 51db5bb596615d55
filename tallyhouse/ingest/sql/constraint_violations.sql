-- uses: delivered_values
WITH ids AS (
    SELECT column_name, given, count(*) AS holders
    FROM (
        SELECT column_name, given FROM delivered_values WHERE column_name = key_name
        UNION ALL SELECT 'smb_id', smb_id FROM raw_smbs
        UNION ALL SELECT 'invoice_id', invoice_id FROM raw_invoices
        UNION ALL SELECT 'event_id', event_id FROM raw_payment_events
        UNION ALL SELECT 'reconciliation_id', reconciliation_id FROM raw_reconciliations
    )
    GROUP BY ALL
)
SELECT table_name, delivery_id, column_name, rule
FROM delivered_values
WHERE rule NOTNULL
UNION ALL
SELECT table_name, delivery_id, column_name, 'primary_key'
FROM delivered_values
JOIN ids USING (column_name, given)
WHERE column_name = key_name AND holders > 1
UNION ALL
SELECT table_name, delivery_id, column_name, 'foreign_key'
FROM delivered_values
ANTI JOIN ids USING (column_name, given)
WHERE given NOTNULL AND column_name = if(table_name = 'inbound_invoices', 'smb_id', 'invoice_id')
