-- uses: paid_invoices
SELECT
    s.smb_id,
    date_trunc('month', s.enrolled_at)::DATE AS cohort_month,
    min(i.sent_month) AS first_month,
    max(i.sent_month) AS last_month
FROM raw_smbs AS s
LEFT JOIN paid_invoices AS i ON i.smb_id = s.smb_id
WHERE s.activated_at NOTNULL
GROUP BY ALL
