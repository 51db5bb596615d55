-- uses: attributed_smbs, paid_invoices
WITH progress AS (
    SELECT
        *,
        activated_at NOTNULL AND smb_id IN (SELECT smb_id FROM raw_invoices) AS has_invoiced,
        (SELECT min(first_captured_at) FROM paid_invoices AS i WHERE i.smb_id = s.smb_id) AS paid_at
    FROM attributed_smbs AS s
)
SELECT
    channel,
    cohort_month,
    count(*) AS enrolled,
    count(activated_at) AS activated,
    count(*) FILTER (has_invoiced) AS invoiced,
    count(paid_at) FILTER (has_invoiced) AS paid,
    median(paid_at::DATE - enrolled_at::DATE) FILTER (has_invoiced) AS median_days_to_first_payment
FROM progress
GROUP BY channel, cohort_month
