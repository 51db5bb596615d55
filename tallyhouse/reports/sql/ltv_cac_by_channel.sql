-- uses: mean_ltv_cac, repair_fee_scale
SELECT
    channel,
    logged.cohorts,
    logged.mean AS avg_ltv_cac_before,
    repaired.mean AS avg_ltv_cac_after,
    (row_number() OVER (ORDER BY repaired.mean DESC NULLS LAST, channel))::INT AS channel_rank
FROM mean_ltv_cac AS logged
JOIN (WITH raw_payment_events AS (FROM repair_fee_scale) FROM (${mean_ltv_cac})) AS repaired
    USING (channel)
