-- uses: stg_reconciliations
SELECT invoice_id, amount_received, reconciliation_status, reconciled_at, source_system
FROM (
    SELECT invoice_id, max(COLUMNS(* EXCLUDE (invoice_id)))
    FROM stg_reconciliations
    GROUP BY invoice_id
)
