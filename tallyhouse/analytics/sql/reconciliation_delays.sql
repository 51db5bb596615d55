-- uses: paid_invoices, stg_reconciliations
SELECT
    source_system,
    size_tier,
    count(*) AS records,
    quantile_cont(hours, 0.5) AS p50_hours,
    quantile_cont(hours, 0.9) AS p90_hours,
    quantile_cont(hours, 0.99) AS p99_hours,
    100 * count(*) FILTER (hours > 96) / records AS over_96h_pct
FROM (
    SELECT *, date_diff('microsecond', first_captured_at, reconciled_at) / 3.6e9 AS hours
    FROM stg_reconciliations
    JOIN paid_invoices USING (invoice_id)
    LEFT JOIN raw_smbs USING (smb_id)
    WHERE reconciled_at NOTNULL
)
GROUP BY source_system, size_tier
