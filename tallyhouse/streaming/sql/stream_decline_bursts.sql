-- uses: stg_payment_events
SELECT
    smb_id,
    time_bucket(to_minutes(15), event_ts) - to_minutes(back) AS period_start,
    count(*) AS declines,
    count(DISTINCT virtual_card_id) AS cards,
    max(event_ts) AS last_declined_at
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM stg_payment_events)
WHERE event_type = 'declined' AND smb_id NOTNULL
GROUP BY smb_id, period_start
HAVING declines >= 5
