-- uses: dim_smb, fct_invoices, mart_smb_cohort_retention, mart_virtual_card_lifecycle
-- uses: mart_channel_unit_economics, mart_reconciliation_exceptions
-- Given unique raw keys, only the SMB dimension can repeat one.
WITH models(model, controls) AS (
    SELECT 'dim_date', list(day(range)::DECIMAL(28, 4))
    FROM range(DATE '2024-10-01', DATE '2028-01-01', to_days(1))
    UNION ALL
    SELECT 'dim_smb', list(cac_usd) FROM dim_smb
    UNION ALL
    SELECT 'fct_invoices', list(total_interchange_fee) FROM fct_invoices
    UNION ALL
    SELECT 'fct_payment_lifecycle', list(amount) FROM fct_payment_lifecycle
    UNION ALL
    SELECT 'mart_smb_cohort_retention', list(smbs_active) FROM mart_smb_cohort_retention
    UNION ALL
    SELECT 'mart_virtual_card_lifecycle', list(gmv_captured) FROM mart_virtual_card_lifecycle
    UNION ALL
    SELECT 'mart_channel_unit_economics', list(total_revenue) FROM mart_channel_unit_economics
    UNION ALL
    SELECT 'mart_reconciliation_exceptions', list(invoice_amount)
    FROM mart_reconciliation_exceptions
),
repeated_smbs AS (SELECT smb_id FROM dim_smb GROUP BY smb_id HAVING count(*) > 1)
SELECT
    model,
    ifnull(len(controls), 0) AS row_count,
    ifnull(list_sum(controls), 0)::DECIMAL(28, 4) AS control_total,
    if(model = 'dim_smb', (SELECT count(*) FROM repeated_smbs), 0) AS repeated_keys,
    NOT EXISTS (FROM repeated_smbs) AS published
FROM models
