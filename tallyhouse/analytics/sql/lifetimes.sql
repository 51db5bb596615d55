-- uses: attributed_smbs, last_captures
SELECT
    *,
    idle_from < cutoff AS went_idle,
    greatest(if(went_idle, idle_from, cutoff)::DATE - activated_at::DATE, 0)::INT AS duration_days
FROM attributed_smbs
JOIN last_captures USING (smb_id)
WHERE activated_at NOTNULL
