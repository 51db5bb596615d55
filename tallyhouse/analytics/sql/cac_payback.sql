-- uses: attributed_smbs, stg_payment_events
WITH cohorts AS (
    SELECT channel, cohort_month, count(*) AS smbs, sum(total_cac)::DECIMAL(22, 2) AS total_cac
    FROM attributed_smbs
    GROUP BY ALL
),
earnings AS (
    SELECT
        channel,
        cohort_month,
        event_ts::DATE AS earned_on,
        interchange_fee,
        sum(ifnull(interchange_fee, 0))
            OVER (PARTITION BY channel, cohort_month ORDER BY event_ts::DATE) AS by_end_of_day
    FROM stg_payment_events AS e
    JOIN raw_invoices AS i ON i.invoice_id = e.invoice_id
    JOIN attributed_smbs AS s ON s.smb_id = i.smb_id
    WHERE event_type = 'captured' AND earned_on BETWEEN cohort_month AND '2026-03-31'
)
SELECT
    c.*,
    ifnull(sum(interchange_fee), 0)::DECIMAL(22, 4) AS total_revenue,
    min(earned_on) FILTER (by_end_of_day >= total_cac) AS payback_date,
    (payback_date - c.cohort_month)::INT AS days_to_payback
FROM cohorts AS c
LEFT JOIN earnings AS e
    ON e.channel IS NOT DISTINCT FROM c.channel AND e.cohort_month = c.cohort_month
GROUP BY 1, 2, 3, 4
