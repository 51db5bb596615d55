-- uses: stg_invoices, invoice_outcomes, invoice_reconciliation
SELECT
    invoice_id, smb_id, payer_id,
    if(invoice_sent_at::DATE BETWEEN '2024-10-01' AND '2027-12-31', invoice_sent_at::DATE, NULL)
        AS invoice_date,
    date_trunc('month', invoice_date)::DATE AS invoice_month,
    invoice_amount, invoice_sent_at, due_date, net_days,
    o.was_captured IS TRUE AS was_captured,
    o.was_chargebacked IS TRUE AS was_chargebacked,
    o.had_expiry IS TRUE AS had_expiry,
    o.had_reissue IS TRUE AS had_reissue,
    ifnull(o.vc_count, 0) AS vc_count,
    first_issued_at, first_captured_at,
    date_diff('day', invoice_sent_at::DATE, first_captured_at::DATE)::INT AS days_to_cash,
    total_interchange_fee,
    books.* EXCLUDE (invoice_id),
    CASE
        WHEN o.was_chargebacked THEN 'chargebacked'
        WHEN o.was_captured THEN 'captured'
        WHEN first_issued_at NOTNULL THEN 'in_flight'
        ELSE 'no_payment_attempt'
    END AS invoice_outcome
FROM stg_invoices
LEFT JOIN invoice_outcomes AS o USING (invoice_id)
LEFT JOIN invoice_reconciliation AS books USING (invoice_id)
