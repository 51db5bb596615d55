-- uses: paid_invoices, stg_reconciliations
WITH stays AS (
    SELECT
        paid.invoice_id,
        invoice_amount,
        first_captured_at::DATE AS entered_on,
        greatest(entered_on, ifnull(min(reconciled_at)::DATE, 'infinity')) AS cleared_on
    FROM paid_invoices AS paid
    LEFT JOIN stg_reconciliations AS books
        ON books.invoice_id = paid.invoice_id AND reconciliation_status = 'matched'
    GROUP BY 1, 2, 3
),
days AS (
    SELECT range::DATE AS date_key FROM range(DATE '2024-10-01', DATE '2026-04-01', to_days(1))
)
SELECT
    date_key,
    count(*) FILTER (entered_on = date_key) AS entered,
    count(*) FILTER (cleared_on = date_key) AS cleared,
    count(*) FILTER (cleared_on > date_key) AS open_invoices,
    ifnull(sum(invoice_amount) FILTER (cleared_on > date_key), 0)::DECIMAL(22, 2) AS open_amount,
    max(date_key - entered_on) FILTER (cleared_on > date_key)::INT AS oldest_open_days
FROM days
LEFT JOIN stays ON date_key BETWEEN entered_on AND cleared_on
GROUP BY date_key
