-- uses: industry_captures
WITH days AS (
    SELECT
        unnest(range(DATE '2024-10-01', DATE '2026-04-01', to_days(1)))::DATE AS date_key, industry
    FROM (SELECT DISTINCT industry FROM stg_smbs)
),
counted AS (
    SELECT *, unnest(range(28))::INT AS age
    FROM industry_captures
    WHERE has_smb AND event_ts >= '2024-10-01'
)
SELECT
    date_key,
    days.industry,
    count(*) FILTER (age = 0) AS captures,
    ifnull(sum(amount) FILTER (age = 0), 0)::DECIMAL(22, 2) AS gmv,
    ifnull(sum(interchange_fee) FILTER (age = 0), 0)::DECIMAL(22, 4) AS fees,
    count(DISTINCT smb_id) FILTER (age = 0) AS active_smbs,
    ifnull(sum(amount), 0)::DECIMAL(22, 2) AS gmv_28d,
    count(DISTINCT smb_id) AS active_smbs_28d
FROM days
LEFT JOIN counted
    ON counted.industry IS NOT DISTINCT FROM days.industry AND event_ts::DATE + age = date_key
GROUP BY date_key, days.industry
