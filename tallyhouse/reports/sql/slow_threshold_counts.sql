-- uses: paid_invoices, invoice_reconciliation
WITH considered AS (
    SELECT
        ifnull(reconciliation_status IN ('unmatched', 'partial'), true) AS by_status,
        date_diff('microsecond', first_captured_at, reconciled_at) / 3.6e9 AS hours
    FROM paid_invoices
    SEMI JOIN raw_smbs USING (smb_id)
    LEFT JOIN invoice_reconciliation USING (invoice_id)
)
SELECT *, status_exceptions + slow_exceptions AS exceptions
FROM (
    SELECT
        slow_hours,
        (SELECT count(*) FROM considered WHERE by_status) AS status_exceptions,
        (SELECT count(*) FROM considered WHERE NOT by_status AND hours > slow_hours)
            AS slow_exceptions
    FROM unnest([24, 48, 72, 96, 120, 168]) AS candidates(slow_hours)
)
