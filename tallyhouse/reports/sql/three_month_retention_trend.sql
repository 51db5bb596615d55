-- uses: mart_smb_cohort_retention
SELECT
    cohort_month, smbs_enrolled, smbs_active, retention_pct,
    (retention_pct - lag(retention_pct) OVER (ORDER BY cohort_month))::DECIMAL(5, 2)
        AS change_points
FROM mart_smb_cohort_retention
WHERE months_since_enrollment = 3
