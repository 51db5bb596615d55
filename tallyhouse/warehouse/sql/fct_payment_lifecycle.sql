-- uses: card_milestones, reissued_invoices
SELECT
    * EXCLUDE (started_at),
    reissued_at NOTNULL AS is_reissued_vc,
    (invoice_id IN (FROM reissued_invoices)) IS TRUE AS invoice_had_reissue,
    date_diff('microsecond', started_at, captured_at) / 3.6e9 AS hours_to_capture,
    date_diff('microsecond', started_at, coalesce(captured_at, expired_at, declined_at)) / 3.6e9
        AS vc_lifetime_hours,
    CASE
        WHEN chargeback_at NOTNULL THEN 'chargebacked'
        WHEN captured_at NOTNULL THEN 'captured'
        WHEN expired_at NOTNULL THEN 'expired'
        WHEN declined_at NOTNULL THEN 'declined'
        WHEN issued_at NOTNULL THEN 'in_flight'
        WHEN reissued_at NOTNULL THEN 'in_flight_post_reissue'
        ELSE 'unknown_orphan'
    END AS final_status,
    captured_at NOTNULL AND reissued_at ISNULL AS was_first_time_success,
    started_at ISNULL AS is_orphan_vc
FROM (SELECT *, ifnull(issued_at, reissued_at) AS started_at FROM card_milestones)
