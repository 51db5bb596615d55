-- uses: fct_payment_lifecycle
SELECT
    virtual_card_id,
    ifnull(issued_at, reissued_at) AS started_at,
    captured_at, chargeback_at, last_event_at, event_count,
    hours_to_capture, final_status, was_first_time_success
FROM fct_payment_lifecycle
JOIN (SELECT virtual_card_id, max(event_ts) AS last_event_at FROM raw_payment_events GROUP BY ALL)
    USING (virtual_card_id)
