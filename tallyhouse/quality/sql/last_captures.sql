SELECT
    smb_id,
    max(event_ts) + to_days(60) AS idle_from,
    max(max(event_ts)) OVER () AS cutoff,
    ifnull(sum(interchange_fee), 0) AS fees
FROM raw_payment_events
WHERE event_type = 'captured'
GROUP BY smb_id
