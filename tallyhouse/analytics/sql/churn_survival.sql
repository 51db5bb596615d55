-- uses: lifetimes
SELECT
    *, product(1 - churned / at_risk) OVER (PARTITION BY channel ORDER BY duration_days) AS survival
FROM (
    SELECT
        channel,
        duration_days,
        (sum(count(*)) OVER (PARTITION BY channel ORDER BY duration_days DESC))::BIGINT AS at_risk,
        count(*) FILTER (went_idle) AS churned,
        count(*) FILTER (NOT went_idle) AS censored
    FROM lifetimes
    GROUP BY channel, duration_days
)
