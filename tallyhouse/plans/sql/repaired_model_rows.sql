-- uses: backfill_churn, repair_fee_scale
WITH repaired_events AS (
    WITH raw_payment_events AS (SELECT * EXCLUDE (was_repaired) FROM repair_fee_scale)
    FROM (${repair_orphan_cards})
)
FROM (
    WITH raw_smbs AS (FROM backfill_churn), raw_payment_events AS (FROM repaired_events)
    FROM (${model_rows})
)
