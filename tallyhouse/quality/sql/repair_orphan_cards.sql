-- uses: orphan_cards
WITH firsts AS (
    FROM raw_payment_events
    SEMI JOIN orphan_cards USING (virtual_card_id)
    QUALIFY row_number() OVER (PARTITION BY virtual_card_id ORDER BY event_ts, event_id) = 1
),
numbered AS (
    SELECT *, (row_number() OVER (ORDER BY virtual_card_id) + (
        SELECT ifnull(max(event_id[8:]::HUGEINT), 0)
        FROM raw_payment_events
        WHERE regexp_full_match(event_id, 'fixevt_[0-9]+')
    ))::TEXT AS digits
    FROM firsts
)
FROM raw_payment_events
UNION ALL BY NAME
SELECT
    'fixevt_' || repeat('0', 6 - length(digits)) || digits AS event_id,
    invoice_id, smb_id, virtual_card_id, amount,
    'vc_issued' AS event_type,
    event_ts - to_minutes(1) AS event_ts
FROM numbered
