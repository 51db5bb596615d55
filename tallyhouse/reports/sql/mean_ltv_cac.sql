-- uses: mart_channel_unit_economics
SELECT
    channel,
    count(*) AS cohorts,
    round((sum(ltv_cac_ratio) * 1000)::BIGINT // count(ltv_cac_ratio) * 0.001, 2)::DECIMAL(22, 2)
        AS mean
FROM mart_channel_unit_economics
GROUP BY channel
