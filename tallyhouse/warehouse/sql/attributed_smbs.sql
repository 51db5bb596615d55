-- uses: stg_smbs, stg_acquisitions
SELECT
    s.*,
    a.acquisition_id,
    a.channel,
    ifnull(sum(a.cac_usd) OVER (PARTITION BY s.smb_id), 0) AS total_cac,
    date_trunc('month', s.enrolled_at)::DATE AS cohort_month
FROM stg_smbs AS s
LEFT JOIN stg_acquisitions AS a ON a.smb_id = s.smb_id
QUALIFY row_number() OVER (PARTITION BY s.smb_id ORDER BY a.acquired_at, a.acquisition_id) = 1
