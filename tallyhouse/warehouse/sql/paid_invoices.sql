-- uses: invoice_outcomes
SELECT
    raw_invoices.*,
    date_trunc('month', invoice_sent_at)::DATE AS sent_month,
    first_captured_at,
    total_interchange_fee
FROM raw_invoices
JOIN invoice_outcomes USING (invoice_id)
WHERE was_captured
