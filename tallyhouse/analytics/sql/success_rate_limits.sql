-- uses: cards_with_dims
SELECT
    smb_id,
    issue_month,
    count(*) AS original_vcs,
    count(capture_micros) AS successes,
    100 * successes / original_vcs AS success_rate_pct,
    196 * sqrt(0.78 * 0.22 / original_vcs) AS margin_points,
    CASE
        WHEN success_rate_pct < 78 - margin_points THEN 'below_target'
        WHEN success_rate_pct > 78 + margin_points THEN 'above_target'
        ELSE 'within_noise'
    END AS verdict
FROM cards_with_dims
WHERE virtual_card_id NOTNULL AND NOT is_reissued_vc AND issue_month <= '2026-03-01'
GROUP BY smb_id, issue_month
