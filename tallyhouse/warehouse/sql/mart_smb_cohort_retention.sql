-- uses: cohort_spine, activity_spans
SELECT
    cohort_month, months_since_enrollment, activity_month, smbs_enrolled,
    count(*) FILTER (
        months_since_enrollment = 0 OR activity_month BETWEEN first_month AND last_month
    ) AS smbs_active,
    round(smbs_active * 100000 // smbs_enrolled * 0.001, 2)::DECIMAL(5, 2) AS retention_pct
FROM cohort_spine
JOIN activity_spans USING (cohort_month)
GROUP BY cohort_month, months_since_enrollment, activity_month, smbs_enrolled
HAVING smbs_active > 0 OR (min(first_month) <= activity_month) IS NOT TRUE
