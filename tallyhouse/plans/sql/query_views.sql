-- uses: stg_smbs, fct_invoices
SELECT
    state_code,
    smb_status,
    count(DISTINCT smb_id) AS smbs,
    count(invoice_id) AS invoices,
    count(*) FILTER (was_captured) AS captured_invoices,
    ifnull(sum(invoice_amount) FILTER (was_captured), 0)::DECIMAL(22, 2) AS gmv
FROM stg_smbs
LEFT JOIN fct_invoices USING (smb_id)
GROUP BY ALL
