-- uses: stg_payment_events, stg_smbs
SELECT
    date_trunc('hour', event_ts) AS hour_start,
    industry,
    count(*) AS events,
    count(*) FILTER (event_type IN ('vc_issued', 'reissued')) AS issuances,
    count(*) FILTER (event_type = 'captured') AS captures,
    count(*) FILTER (event_type = 'declined') AS declines,
    count(*) FILTER (event_type = 'expired') AS expiries,
    count(*) FILTER (event_type = 'chargeback') AS chargebacks,
    ifnull(sum(amount) FILTER (event_type = 'captured'), 0)::DECIMAL(22, 2) AS gmv,
    ifnull(sum(interchange_fee) FILTER (event_type = 'captured'), 0)::DECIMAL(22, 4) AS fees
FROM stg_payment_events
LEFT JOIN stg_smbs USING (smb_id)
GROUP BY hour_start, industry
