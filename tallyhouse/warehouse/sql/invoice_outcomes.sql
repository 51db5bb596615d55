-- uses: stg_payment_events
-- Brute force: all of an invoice's events are gathered in one list and inspected there.
SELECT
    invoice_id,
    len(captures) > 0 AS was_captured,
    list_contains(types, 'chargeback') AS was_chargebacked,
    list_contains(types, 'expired') AS had_expiry,
    list_contains(types, 'reissued') AS had_reissue,
    list_unique([e.virtual_card_id FOR e IN events])::BIGINT AS vc_count,
    list_min([e.event_ts FOR e IN events IF e.event_type = 'vc_issued']) AS first_issued_at,
    list_min([e.event_ts FOR e IN captures]) AS first_captured_at,
    list_sum([e.interchange_fee FOR e IN captures])::DECIMAL(22, 4) AS total_interchange_fee
FROM (
    SELECT
        *,
        [e FOR e IN events IF e.event_type = 'captured'] AS captures,
        [e.event_type FOR e IN events IF e.event_type NOTNULL] AS types
    FROM (SELECT invoice_id, list(logged) AS events FROM stg_payment_events AS logged GROUP BY 1)
)
