-- uses: channel_cohorts
-- Quotients are cut to thousandths in whole numbers and then rounded, which is exact.
WITH exact AS (
    SELECT
        *,
        (revenue * 10000)::HUGEINT AS earned,
        (total_cac * 10000)::HUGEINT AS spent,
        nullif(activated_smbs, 0) AS earners,
        DATE '2026-03-31' - cohort_month AS days,
        if(days <> 0 AND earned * 720 / days < earned * 2, days, 360) AS days_projected_from
    FROM channel_cohorts
)
SELECT
    channel, cohort_month, smbs_acquired, activated_smbs, churned_smbs,
    round(activated_smbs * 100000 // smbs_acquired * 0.001, 2)::DECIMAL(5, 2)
        AS activation_rate_pct,
    total_cac,
    round((spent // (10 * costed_smbs))::BIGINT * 0.001, 2)::DECIMAL(12, 2) AS avg_cac_per_smb,
    total_gmv,
    round(revenue, 2)::DECIMAL(22, 2) AS total_revenue,
    round((earned // (10 * earners))::BIGINT * 0.001, 2)::DECIMAL(22, 2)
        AS revenue_per_activated_smb,
    round((earned * 72 // (earners * days_projected_from))::BIGINT * 0.001, 2)::DECIMAL(22, 2)
        AS ltv_estimate,
    round(
        (
            earned * 720000 * costed_smbs // (earners * days_projected_from * nullif(spent, 0))
        )::BIGINT
        * 0.001,
        2
    )::DECIMAL(22, 2) AS ltv_cac_ratio,
    round(days * 100 // 30 * 0.01, 1)::DECIMAL(8, 1) AS months_observed
FROM exact
