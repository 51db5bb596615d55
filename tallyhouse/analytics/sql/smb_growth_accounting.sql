-- uses: paid_invoices
WITH active AS (
    SELECT smb_id, sent_month, ifnull(sum(invoice_amount), 0) AS amount
    FROM paid_invoices
    WHERE smb_id NOTNULL
    GROUP BY ALL
),
months AS (
    SELECT range::DATE AS activity_month
    FROM range(DATE '2024-10-01', DATE '2026-04-01', to_months(1))
),
standings AS (
    SELECT
        activity_month,
        smb_id,
        min(sent_month) = activity_month AS is_new,
        sum(amount) FILTER (sent_month = activity_month) AS this_month,
        sum(amount) FILTER (sent_month = activity_month - to_months(1)) AS last_month
    FROM months
    LEFT JOIN active ON sent_month <= activity_month
    GROUP BY activity_month, smb_id
)
SELECT
    activity_month,
    count(this_month) AS active_smbs,
    count(*) FILTER (is_new) AS new_smbs,
    count(this_month + last_month) AS retained_smbs,
    active_smbs - new_smbs - retained_smbs AS returning_smbs,
    count(last_month) - retained_smbs AS lapsed_smbs,
    ifnull(sum(this_month), 0)::DECIMAL(22, 2) AS gmv,
    ifnull(sum(last_month) FILTER (this_month ISNULL), 0)::DECIMAL(22, 2) AS lapsed_gmv
FROM standings
GROUP BY activity_month
