-- uses: repair_fee_scale, orphan_cards
SELECT
    'card_issuance' AS alert_type,
    virtual_card_id AS subject_id,
    first_event_ts,
    event_count AS events
FROM orphan_cards
WHERE virtual_card_id NOTNULL
UNION ALL
SELECT 'fee_ratio', event_id, event_ts, 1 FROM repair_fee_scale WHERE was_repaired
UNION ALL
SELECT 'time_window', event_id, event_ts, 1
FROM raw_payment_events
WHERE event_type <> 'chargeback' AND event_ts NOT BETWEEN '2024-10-01' AND '2026-05-01'
