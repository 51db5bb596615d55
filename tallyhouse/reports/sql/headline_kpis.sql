-- uses: mart_virtual_card_lifecycle, mart_reconciliation_exceptions, fct_invoices
SELECT
    enrolled AS enrolled_smbs,
    activated_smbs,
    round(activated_smbs * 10000 // nullif(enrolled, 0) * 0.01, 1)::DECIMAL(12, 1)
        AS activation_pct,
    original_vcs,
    round(successes * 10000 // nullif(original_vcs, 0) * 0.01, 1)::DECIMAL(12, 1)
        AS first_time_success_pct,
    (SELECT median(days_to_cash) FROM fct_invoices)::DECIMAL(12, 1) AS median_days_to_cash,
    exceptions,
    captured_invoices,
    round(exceptions * 10000 // nullif(captured_invoices, 0) * 0.01, 1)::DECIMAL(12, 1)
        AS exception_pct
FROM (
    SELECT
        (SELECT count(*) FROM raw_smbs) AS enrolled,
        (SELECT count(activated_at) FROM raw_smbs) AS activated_smbs,
        ifnull(sum(original_vcs), 0)::BIGINT AS original_vcs,
        sum(first_time_successes)::BIGINT AS successes,
        (SELECT count(*) FROM mart_reconciliation_exceptions) AS exceptions,
        (SELECT count(*) FROM fct_invoices WHERE invoice_outcome = 'captured') AS captured_invoices
    FROM mart_virtual_card_lifecycle
)
