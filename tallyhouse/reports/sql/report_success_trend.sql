-- uses: cards_with_dims
SELECT
    issue_month,
    card_network,
    count(*) FILTER (NOT is_reissued_vc) AS original_vcs,
    count(*) FILTER (was_first_time_success) AS successes,
    100 * successes / nullif(original_vcs, 0) AS success_rate_pct,
    (sum(original_vcs) OVER (PARTITION BY issue_month))::BIGINT AS month_original_vcs
FROM cards_with_dims
WHERE issue_month <= '2026-03-01'
GROUP BY issue_month, card_network
