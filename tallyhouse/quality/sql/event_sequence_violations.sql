-- uses: stg_payment_events
SELECT
    event_id, virtual_card_id, event_ts, event_type,
    lag(event_type) OVER life AS previous_type,
    lag(event_id) OVER life AS previous_event_id
FROM stg_payment_events
WHERE virtual_card_id NOTNULL AND event_type NOTNULL
WINDOW life AS (
    PARTITION BY virtual_card_id
    ORDER BY
        event_ts,
        list_position(
            split('vc_issued reissued authorized declined expired captured chargeback', ' '),
            event_type
        ) NULLS LAST,
        event_id
)
QUALIFY NOT CASE
    WHEN previous_type ISNULL THEN event_type IN ('vc_issued', 'reissued')
    WHEN previous_type IN ('vc_issued', 'reissued')
        THEN event_type IN ('authorized', 'declined', 'expired')
    WHEN previous_type = 'authorized' THEN event_type = 'captured'
    WHEN previous_type = 'captured' THEN event_type = 'chargeback'
    ELSE false
END
