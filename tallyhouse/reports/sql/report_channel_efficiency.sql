-- uses: mart_channel_unit_economics
SELECT
    *,
    total_cac::DOUBLE / acquired AS blended_cac,
    100 * activated / acquired AS activation_rate_pct,
    (acquired - activated) * blended_cac AS wasted_cac,
    wasted_cac / nullif(max(wasted_cac) OVER (), 0) AS relative_waste
FROM (
    SELECT
        channel,
        sum(smbs_acquired)::BIGINT AS acquired,
        sum(activated_smbs)::BIGINT AS activated,
        sum(total_cac)::DECIMAL(22, 2) AS total_cac,
        sum(total_revenue)::DECIMAL(22, 2) AS total_revenue
    FROM mart_channel_unit_economics
    GROUP BY channel
)
