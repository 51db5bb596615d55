-- uses: attributed_smbs, smb_revenue
SELECT
    a.channel,
    a.campaign,
    count(*) AS acquisitions,
    ifnull(sum(cac_usd), 0)::DECIMAL(22, 2) AS spend,
    ifnull(sum(cac_usd) FILTER (s.smb_id ISNULL), 0)::DECIMAL(22, 2) AS unattributed_spend,
    ifnull(sum(cac_usd) FILTER (smb_status = 'never_activated'), 0)::DECIMAL(22, 2) AS wasted_spend,
    count(activated_at) FILTER (a.acquisition_id = s.acquisition_id) AS activated_smbs,
    ifnull(sum(r.revenue) FILTER (a.acquisition_id = s.acquisition_id), 0)::DECIMAL(22, 4)
        AS revenue,
    spend::DOUBLE / nullif(activated_smbs, 0) AS cost_per_activation
FROM stg_acquisitions AS a
LEFT JOIN attributed_smbs AS s ON s.smb_id = a.smb_id
LEFT JOIN smb_revenue AS r ON r.smb_id = s.smb_id
GROUP BY a.channel, a.campaign
