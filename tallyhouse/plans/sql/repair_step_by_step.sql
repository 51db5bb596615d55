-- uses: backfill_churn, repair_fee_scale, data_quality_suite
WITH marked AS (SELECT * EXCLUDE (was_marked) FROM backfill_churn),
rescaled AS (SELECT * EXCLUDE (was_repaired) FROM repair_fee_scale),
extended AS (WITH raw_payment_events AS (FROM rescaled) FROM (${repair_orphan_cards})),
jobs(step, job, rows_changed) AS (
    SELECT 1, 'load_raw_tables', sum(observed)::BIGINT
    FROM data_quality_suite WHERE check_name = 'non_empty'
    UNION ALL
    SELECT 2, 'backfill_churn', count(*) FROM (FROM marked EXCEPT FROM raw_smbs)
    UNION ALL
    SELECT 3, 'repair_fee_scale', count(*) FROM (FROM rescaled EXCEPT FROM raw_payment_events)
    UNION ALL
    SELECT 4, 'repair_orphan_cards', count(*) FROM (FROM extended EXCEPT FROM rescaled)
    UNION ALL
    SELECT 5, 'build_warehouse', 0
),
figures AS (
    SELECT 1 AS step, * FROM (${step_figures})
    UNION ALL
    SELECT 2, * FROM (WITH raw_smbs AS (FROM marked) FROM (${step_figures}))
    UNION ALL
    SELECT 3, * FROM (
        WITH raw_smbs AS (FROM marked), raw_payment_events AS (FROM rescaled) FROM (${step_figures})
    )
    UNION ALL
    SELECT unnest([4, 5]), * FROM (
        WITH raw_smbs AS (FROM marked), raw_payment_events AS (FROM extended) FROM (${step_figures})
    )
),
marts AS (
    WITH raw_smbs AS (FROM marked), raw_payment_events AS (FROM extended)
    SELECT
        5 AS step,
        (SELECT ifnull(sum(total_vcs), 0) FROM (${mart_virtual_card_lifecycle}))::BIGINT
            AS mart_cards,
        ifnull(sum(total_revenue), 0)::DECIMAL(28, 2) AS mart_revenue
    FROM (${mart_channel_unit_economics})
)
FROM jobs JOIN figures USING (step) LEFT JOIN marts USING (step)
