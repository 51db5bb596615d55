-- uses: cycle_figures, backfill_churn, repair_fee_scale
WITH repaired_events AS (
    WITH raw_payment_events AS (SELECT * EXCLUDE (was_repaired) FROM repair_fee_scale)
    FROM (${repair_orphan_cards})
),
repaired AS (
    WITH raw_smbs AS (FROM backfill_churn), raw_payment_events AS (FROM repaired_events)
    FROM (${cycle_figures})
)
SELECT
    table_name,
    measure,
    logged.value AS value_before,
    repaired.value AS value_after,
    logged.passed AS passed_before,
    repaired.passed AS passed_after
FROM cycle_figures AS logged
JOIN repaired USING (table_name, measure)
