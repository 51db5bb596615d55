-- uses: load_smbs, all_invoices, all_events, all_reconciliations
WITH editions AS (
    SELECT -1 AS sign, * FROM (${repaired_model_rows})
    UNION ALL
    SELECT 1, * FROM (
        WITH raw_smbs AS (SELECT * EXCLUDE (change) FROM load_smbs),
        raw_invoices AS (FROM all_invoices),
        raw_payment_events AS (FROM all_events),
        raw_reconciliations AS (FROM all_reconciliations)
        FROM (${repaired_model_rows})
    )
),
changes AS (
    SELECT model, sum(greatest(surplus, 0)) AS added, sum(greatest(-surplus, 0)) AS removed
    FROM (SELECT model, sum(sign * copies) AS surplus FROM editions GROUP BY model, content)
    GROUP BY model
)
SELECT
    model,
    arg_min(row_count, sign) AS rows_before,
    arg_max(row_count, sign) AS rows_after,
    any_value(added)::BIGINT AS rows_added,
    any_value(removed)::BIGINT AS rows_removed,
    arg_min(control_total, sign) AS total_before,
    arg_max(control_total, sign) AS total_after,
    bool_or(published AND sign = 1) AS published
FROM editions
JOIN changes USING (model)
GROUP BY model
