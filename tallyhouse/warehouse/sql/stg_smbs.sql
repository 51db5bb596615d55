SELECT
    smb_id,
    trim(business_name, ' ') AS business_name,
    lower(industry) AS industry,
    upper(state) AS state_code,
    enrolled_at,
    activated_at,
    churned_at,
    size_tier,
    if(activated_at IS NULL, 'never_activated', if(churned_at IS NULL, 'active', 'churned'))
        AS smb_status
FROM raw_smbs
