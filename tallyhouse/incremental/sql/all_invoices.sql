-- uses: load_invoices
FROM raw_invoices
UNION ALL
SELECT * EXCLUDE (delivery_id, outcome) FROM load_invoices WHERE outcome = 'loaded'
