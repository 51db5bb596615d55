-- uses: build_warehouse
-- Each model's manifest entry, with how often each of its rows occurs. The calendar never changes.
WITH written(model, content) AS (
    SELECT 'dim_smb', t::VARCHAR FROM dim_smb AS t
    UNION ALL
    SELECT 'fct_invoices', t::VARCHAR FROM fct_invoices AS t
    UNION ALL
    SELECT 'fct_payment_lifecycle', t::VARCHAR FROM fct_payment_lifecycle AS t
    UNION ALL
    SELECT 'mart_smb_cohort_retention', t::VARCHAR FROM mart_smb_cohort_retention AS t
    UNION ALL
    SELECT 'mart_virtual_card_lifecycle', t::VARCHAR FROM mart_virtual_card_lifecycle AS t
    UNION ALL
    SELECT 'mart_channel_unit_economics', t::VARCHAR FROM mart_channel_unit_economics AS t
    UNION ALL
    SELECT 'mart_reconciliation_exceptions', t::VARCHAR FROM mart_reconciliation_exceptions AS t
)
SELECT model, row_count, control_total, published, content, count(content) AS copies
FROM build_warehouse
LEFT JOIN written USING (model)
GROUP BY ALL
