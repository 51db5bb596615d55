-- uses: stg_payment_events
WITH marked AS (
    SELECT *, (event_ts <= lag(event_ts) OVER alike + to_seconds(120)) IS TRUE AS is_repeat
    FROM stg_payment_events
    WHERE virtual_card_id NOTNULL
    WINDOW alike AS (PARTITION BY virtual_card_id, event_type, amount ORDER BY event_ts, event_id)
),
chained AS (
    SELECT *, count(*) FILTER (NOT is_repeat) OVER alike AS chain_number
    FROM marked
    WINDOW alike AS (PARTITION BY virtual_card_id, event_type, amount ORDER BY event_ts, event_id)
)
SELECT
    event_id,
    first_value(event_id) OVER in_chain AS original_event_id,
    virtual_card_id,
    event_type,
    date_diff('microsecond', min(event_ts) OVER in_chain, event_ts) / 1e6 AS seconds_after_original,
    interchange_fee
FROM chained
WINDOW in_chain AS (
    PARTITION BY virtual_card_id, event_type, amount, chain_number ORDER BY event_ts, event_id
)
QUALIFY is_repeat
