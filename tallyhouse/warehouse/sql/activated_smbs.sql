SELECT
    smb_id, industry, size_tier, activated_at,
    row_number() OVER (ORDER BY activated_at, smb_id) AS position
FROM raw_smbs
WHERE activated_at NOTNULL
