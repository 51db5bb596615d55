-- uses: mart_smb_cohort_retention, point_in_time_retention
WITH curves AS (
    SELECT 'span' AS definition, * FROM mart_smb_cohort_retention
    UNION ALL
    SELECT 'point_in_time', * FROM point_in_time_retention
)
SELECT
    definition,
    cohort_month,
    month_0.retention_pct AS month_0_pct,
    month_1.retention_pct AS month_1_pct,
    (month_1_pct > month_0_pct) IS TRUE AS flagged
FROM (FROM curves WHERE months_since_enrollment = 0) AS month_0
LEFT JOIN (FROM curves WHERE months_since_enrollment = 1) AS month_1
    USING (definition, cohort_month)
