-- uses: repair_fee_scale, orphan_cards
SELECT
    count(*) AS captures,
    count(*) FILTER (was_repaired) AS bad_fees,
    ifnull(sum(logged.interchange_fee), 0)::DECIMAL(22, 4) AS fees_before,
    ifnull(sum(repaired.interchange_fee), 0)::DECIMAL(22, 4) AS fees_after,
    (SELECT count(*) FROM (SELECT DISTINCT virtual_card_id FROM raw_payment_events)) AS cards,
    (SELECT count(*) FROM orphan_cards) AS orphan_cards
FROM raw_payment_events AS logged
JOIN repair_fee_scale AS repaired USING (event_id)
WHERE logged.event_type = 'captured'
