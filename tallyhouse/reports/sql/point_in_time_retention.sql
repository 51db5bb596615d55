-- uses: cohort_spine, activity_spans
SELECT
    cohort_month, months_since_enrollment, activity_month, smbs_enrolled,
    count(DISTINCT paid.smb_id) AS smbs_active,
    round(smbs_active * 100000 // smbs_enrolled * 0.001, 2)::DECIMAL(5, 2) AS retention_pct
FROM cohort_spine
JOIN activity_spans AS member USING (cohort_month)
LEFT JOIN paid_invoices AS paid ON paid.smb_id = member.smb_id AND sent_month = activity_month
GROUP BY cohort_month, months_since_enrollment, activity_month, smbs_enrolled
