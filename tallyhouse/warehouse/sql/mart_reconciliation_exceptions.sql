-- uses: paid_invoices, invoice_reconciliation, stg_smbs
SELECT
    invoice_id, smb_id, business_name, industry, size_tier, invoice_amount,
    first_captured_at AS captured_at,
    reconciled_at, reconciliation_status, amount_received, source_system,
    (amount_received - invoice_amount)::DECIMAL(13, 2) AS reconciliation_delta,
    date_diff('microsecond', captured_at, reconciled_at) / 3.6e9 AS hours_to_reconcile,
    ifnull(
        hours_to_reconcile, date_diff('microsecond', captured_at, TIMESTAMP '2026-03-31') / 3.6e9
    ) AS hours_since_capture,
    CASE
        WHEN reconciliation_status ISNULL THEN 'no_rec_record'
        WHEN reconciliation_status = 'unmatched' THEN 'unmatched'
        WHEN reconciliation_status = 'partial' THEN if(
            abs(reconciliation_delta) > 0.02 * invoice_amount,
            'partial_large_delta',
            'partial_small_delta'
        )
        WHEN hours_to_reconcile > 96 THEN 'slow_reconciliation'
    END AS exception_type
FROM paid_invoices
JOIN stg_smbs USING (smb_id)
LEFT JOIN invoice_reconciliation USING (invoice_id)
WHERE exception_type NOTNULL
