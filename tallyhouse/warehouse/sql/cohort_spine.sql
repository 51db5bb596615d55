-- uses: cohort_sizes
SELECT *, (cohort_month + to_months(months_since_enrollment))::DATE AS activity_month
FROM (SELECT *, unnest(range(18))::INT AS months_since_enrollment FROM cohort_sizes)
WHERE activity_month <= '2026-03-31'
