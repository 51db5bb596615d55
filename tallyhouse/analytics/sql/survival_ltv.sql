-- uses: churn_survival
WITH channels AS (
    SELECT
        channel,
        count(*) AS subjects,
        sum(fees)::DOUBLE / nullif(sum(duration_days), 0) AS revenue_per_day,
        (SELECT sum(total_cac) FROM attributed_smbs WHERE channel IS NOT DISTINCT FROM l.channel)
            AS cost
    FROM lifetimes AS l
    GROUP BY channel
),
daily AS (
    SELECT c.*, ifnull(arg_max(survival, duration_days), 1) AS surviving
    FROM (SELECT *, unnest(range(720)) AS age FROM channels) AS c
    LEFT JOIN churn_survival AS curve
        ON curve.channel IS NOT DISTINCT FROM c.channel AND duration_days <= age
    GROUP BY ALL
)
SELECT
    channel,
    subjects,
    sum(surviving) AS expected_days,
    revenue_per_day,
    expected_days * revenue_per_day AS ltv,
    cost::DOUBLE / subjects AS cac_per_subject,
    ltv / nullif(cac_per_subject, 0) AS ltv_cac_ratio
FROM daily
GROUP BY channel, subjects, revenue_per_day, cost
