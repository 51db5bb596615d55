-- uses: accepted_smbs
WITH latest AS (
    SELECT * EXCLUDE (delivery_id, received_at)
    FROM accepted_smbs
    QUALIFY row_number() OVER (PARTITION BY smb_id ORDER BY received_at DESC, delivery_id DESC) = 1
),
changed AS (FROM latest EXCEPT FROM raw_smbs)
SELECT *, if(smb_id IN (SELECT smb_id FROM raw_smbs), 'updated', 'inserted') AS change
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM raw_smbs ANTI JOIN changed USING (smb_id)
