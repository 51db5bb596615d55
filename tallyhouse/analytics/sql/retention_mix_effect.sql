-- uses: attributed_smbs, activity_spans
WITH members AS (
    SELECT
        cohort_month,
        ((cohort_month + to_months(3) BETWEEN first_month AND last_month) IS TRUE)::INT AS stayed,
        avg(stayed) OVER (PARTITION BY channel, size_tier) AS segment_rate
    FROM activity_spans
    JOIN attributed_smbs USING (smb_id, cohort_month)
    WHERE cohort_month <= '2025-12-01'
)
SELECT
    cohort_month,
    count(*) AS smbs,
    sum(stayed)::BIGINT AS retained,
    100 * avg(stayed) AS actual_pct,
    100 * avg(segment_rate) AS expected_pct
FROM members
GROUP BY cohort_month
