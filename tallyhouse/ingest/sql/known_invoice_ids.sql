-- uses: load_invoices
SELECT invoice_id FROM raw_invoices
UNION ALL
SELECT invoice_id FROM load_invoices WHERE outcome = 'loaded'
