-- uses: fct_invoices, stg_smbs
SELECT
    grouping(sent_month, industry, state_code, size_tier)::INT AS totalled,
    sent_month, industry, state_code, size_tier,
    count(*) AS invoices,
    count(DISTINCT smb_id) AS smbs,
    count(*) FILTER (was_captured) AS captured_invoices,
    ifnull(sum(invoice_amount) FILTER (was_captured), 0)::DECIMAL(22, 2) AS gmv,
    ifnull(sum(total_interchange_fee), 0)::DECIMAL(22, 4) AS revenue
FROM (SELECT *, date_trunc('month', invoice_sent_at)::DATE AS sent_month FROM fct_invoices)
JOIN stg_smbs USING (smb_id)
GROUP BY CUBE (sent_month, industry, state_code, size_tier)
HAVING invoices > 0
