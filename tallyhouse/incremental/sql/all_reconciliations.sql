-- uses: load_reconciliations
FROM raw_reconciliations
UNION ALL
SELECT * EXCLUDE (delivery_id, outcome) FROM load_reconciliations WHERE outcome = 'loaded'
