-- uses: smb_revenue
SELECT
    lower(a.channel) AS channel,
    date_trunc('month', enrolled_at)::DATE AS cohort_month,
    count(*) AS smbs_acquired,
    count(activated_at) AS activated_smbs,
    count(churned_at) AS churned_smbs,
    count(cost_usd) AS costed_smbs,
    sum(cost_usd)::DECIMAL(22, 2) AS total_cac,
    ifnull(sum(gmv), 0)::DECIMAL(22, 2) AS total_gmv,
    ifnull(sum(r.revenue), 0)::DECIMAL(22, 4) AS revenue
FROM raw_smbs
JOIN raw_acquisitions AS a USING (smb_id)
LEFT JOIN smb_revenue AS r USING (smb_id)
WHERE a.channel NOTNULL
GROUP BY 1, 2
