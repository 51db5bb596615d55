-- uses: cards_with_dims
-- Quotients are cut to thousandths in whole numbers and then rounded, which is exact.
WITH segments AS (
    SELECT
        issue_month, industry, card_network,
        count(*) AS total_vcs,
        count_if(is_reissued_vc)::BIGINT AS reissued_vcs,
        count_if(was_first_time_success)::BIGINT AS first_time_successes,
        count_if(invoice_had_reissue AND NOT is_reissued_vc)::BIGINT AS replaced,
        histogram(final_status) AS ended,
        list(capture_micros ORDER BY capture_micros) FILTER (capture_micros NOTNULL) AS waits,
        list((amount * 1000)::HUGEINT) FILTER (final_status = 'captured') AS mills,
        list(interchange_fee) FILTER (final_status = 'captured') AS fees
    FROM cards_with_dims
    GROUP BY ALL
)
SELECT
    issue_month, industry, card_network, total_vcs,
    total_vcs - reissued_vcs AS original_vcs,
    reissued_vcs,
    first_time_successes,
    round(first_time_successes * 100000 // nullif(original_vcs, 0) * 0.001, 2)::DECIMAL(5, 2)
        AS first_time_success_rate_pct,
    ifnull(ended['declined'], 0)::BIGINT AS declined_count,
    ifnull(ended['expired'], 0)::BIGINT AS expired_count,
    ifnull(ended['chargebacked'], 0)::BIGINT AS chargebacked_count,
    round(replaced * 100000 // nullif(original_vcs, 0) * 0.001, 2)::DECIMAL(5, 2)
        AS reissue_rate_pct,
    round((list_sum(waits) // (len(waits) * 3600000))::BIGINT * 0.001, 2)::DECIMAL(12, 2)
        AS avg_hours_to_capture,
    round(
        (waits[(len(waits) + 1) // 2] + waits[len(waits) // 2 + 1]) // 7200000 * 0.001, 2
    )::DECIMAL(12, 2) AS median_hours_to_capture,
    (list_sum(mills)::BIGINT * 0.001)::DECIMAL(22, 2) AS gmv_captured,
    list_sum(fees)::DECIMAL(22, 4) AS total_interchange_fees,
    round((list_sum(mills) // list_count(mills))::BIGINT * 0.001, 2)::DECIMAL(12, 2)
        AS avg_captured_amount
FROM segments
