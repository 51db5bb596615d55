-- uses: fct_invoices
WITH at_month_ends AS (
    SELECT
        *, unnest(range(DATE '2024-11-01', DATE '2026-05-01', to_months(1)))::DATE - 1 AS month_end
    FROM fct_invoices
    WHERE invoice_amount > 0
)
SELECT
    month_end,
    CASE
        WHEN month_end - due_date > 90 THEN 'over_90'
        WHEN month_end - due_date > 60 THEN '61_90'
        WHEN month_end - due_date > 30 THEN '31_60'
        WHEN month_end - due_date > 0 THEN '1_30'
        WHEN due_date NOTNULL THEN 'current'
        ELSE 'no_due_date'
    END AS bucket,
    count(*) AS invoices,
    sum(invoice_amount)::DECIMAL(22, 2) AS open_amount,
    count(DISTINCT payer_id) AS payers
FROM at_month_ends
WHERE invoice_sent_at::DATE <= month_end AND (first_captured_at::DATE <= month_end) IS NOT TRUE
GROUP BY ALL
