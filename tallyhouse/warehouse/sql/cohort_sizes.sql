SELECT date_trunc('month', enrolled_at)::DATE AS cohort_month, count(activated_at) AS smbs_enrolled
FROM raw_smbs
GROUP BY cohort_month
HAVING smbs_enrolled > 0
