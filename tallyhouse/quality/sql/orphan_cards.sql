SELECT virtual_card_id, count(*) AS event_count, min(event_ts) AS first_event_ts
FROM raw_payment_events
GROUP BY virtual_card_id
HAVING count(event_type) > 0 AND count(*) FILTER (event_type IN ('vc_issued', 'reissued')) = 0
