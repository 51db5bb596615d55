-- uses: mart_smb_cohort_retention
FROM (SELECT cohort_month, months_since_enrollment, retention_pct FROM mart_smb_cohort_retention)
PIVOT (
    first(retention_pct) FOR months_since_enrollment IN (
        0 AS month_0, 1 AS month_1, 2 AS month_2, 3 AS month_3, 4 AS month_4, 5 AS month_5,
        6 AS month_6, 7 AS month_7, 8 AS month_8, 9 AS month_9, 10 AS month_10, 11 AS month_11,
        12 AS month_12
    )
)
