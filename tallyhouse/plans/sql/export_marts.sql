-- uses: mart_smb_cohort_retention, mart_virtual_card_lifecycle, mart_channel_unit_economics
-- uses: report_success_trend, mart_reconciliation_exceptions
WITH exported(dataset, position, keys, business_name) AS (
    SELECT
        'mart_smb_cohort_retention',
        row_number() OVER (ORDER BY cohort_month, months_since_enrollment),
        [cohort_month::VARCHAR, months_since_enrollment::VARCHAR],
        NULL
    FROM mart_smb_cohort_retention
    UNION ALL
    SELECT
        'mart_virtual_card_lifecycle',
        row_number() OVER (ORDER BY issue_month, industry, card_network),
        [issue_month::VARCHAR, industry, card_network],
        NULL
    FROM mart_virtual_card_lifecycle
    UNION ALL
    SELECT
        'mart_channel_unit_economics',
        row_number() OVER (ORDER BY cohort_month, channel),
        [cohort_month::VARCHAR, channel],
        NULL
    FROM mart_channel_unit_economics
    UNION ALL
    SELECT
        'report_success_trend',
        row_number() OVER (ORDER BY issue_month, card_network),
        [issue_month::VARCHAR, card_network],
        NULL
    FROM report_success_trend
    UNION ALL
    SELECT
        'mart_reconciliation_exceptions',
        row_number() OVER (ORDER BY hours_since_capture DESC, invoice_id),
        [invoice_id],
        business_name
    FROM mart_reconciliation_exceptions
)
SELECT dataset, position, keys[1] AS key_1, keys[2] AS key_2, keys[3] AS key_3, business_name
FROM exported
