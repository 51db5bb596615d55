-- uses: last_captures
SELECT * EXCLUDE (idle_from) REPLACE (if(was_marked, idle_from, churned_at) AS churned_at)
FROM (
    SELECT
        raw_smbs.*, idle_from, (activated_at NOTNULL AND idle_from < cutoff) IS TRUE AS was_marked
    FROM raw_smbs
    LEFT JOIN last_captures USING (smb_id)
)
