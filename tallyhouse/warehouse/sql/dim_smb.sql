-- uses: stg_smbs, stg_acquisitions
SELECT
    smb_id, business_name, industry, state_code, size_tier,
    enrolled_at, activated_at, churned_at, smb_status,
    channel AS acquisition_channel,
    campaign AS acquisition_campaign,
    cac_usd,
    acquired_at,
    date_diff('day', acquired_at::DATE, enrolled_at::DATE)::INT AS days_acquisition_to_enroll,
    date_diff('day', enrolled_at::DATE, activated_at::DATE)::INT AS days_enroll_to_activate,
    date_diff('day', enrolled_at::DATE, ifnull(churned_at::DATE, DATE '2026-03-31'))::INT
        AS tenure_days,
    make_date(year(enrolled_at), month(enrolled_at), 1) AS enrollment_cohort_month
FROM stg_smbs
LEFT JOIN stg_acquisitions USING (smb_id)
