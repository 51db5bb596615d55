SELECT *
    REPLACE (
        lower(reconciliation_status) AS reconciliation_status, lower(source_system) AS source_system
    )
    RENAME (payment_amount_received AS amount_received)
FROM raw_reconciliations
