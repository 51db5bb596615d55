-- uses: mart_reconciliation_exceptions, rebuilt_exception_queue
SELECT
    invoice_id,
    invoice.smb_id,
    invoice.invoice_amount,
    started.exception_type AS type_before,
    rebuilt.exception_type AS type_after,
    if(type_before ISNULL, 'opened', if(type_after ISNULL, 'closed', 'retyped')) AS change
FROM all_invoices AS invoice
LEFT JOIN mart_reconciliation_exceptions AS started USING (invoice_id)
LEFT JOIN rebuilt_exception_queue AS rebuilt USING (invoice_id)
WHERE type_before IS DISTINCT FROM type_after
