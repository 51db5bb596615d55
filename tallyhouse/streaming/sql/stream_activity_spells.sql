WITH captures AS (
    SELECT *, event_ts > lag(event_ts) OVER history + to_days(60) AS after_gap
    FROM raw_payment_events
    WHERE event_type = 'captured' AND smb_id NOTNULL
    WINDOW history AS (PARTITION BY smb_id ORDER BY event_ts)
)
SELECT
    smb_id,
    min(event_ts) AS first_captured_at,
    max(event_ts) AS last_captured_at,
    count(*) AS captures,
    ifnull(sum(amount), 0)::DECIMAL(22, 2) AS gmv
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY smb_id ORDER BY event_ts) AS spell
    FROM captures
)
GROUP BY smb_id, spell
