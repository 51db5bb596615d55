-- uses: accepted_smbs
WITH records AS (
    SELECT
        smb_id,
        received_at,
        {
            'industry': lower(industry),
            'state_code': upper(state),
            'size_tier': size_tier,
            'smb_status': if(
                activated_at ISNULL, 'never_activated', if(churned_at ISNULL, 'active', 'churned')
            )
        } AS tracked
    FROM (FROM raw_smbs UNION ALL BY NAME FROM accepted_smbs)
    QUALIFY row_number() OVER (PARTITION BY smb_id, received_at ORDER BY delivery_id DESC) = 1
),
openings AS (
    FROM records
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY smb_id ORDER BY received_at NULLS FIRST)
)
SELECT
    smb_id,
    (row_number() OVER life)::INT AS version,
    tracked.*,
    received_at AS valid_from,
    lead(received_at) OVER life AS valid_to,
    valid_to ISNULL AS is_current
FROM openings
WINDOW life AS (PARTITION BY smb_id ORDER BY received_at NULLS FIRST)
