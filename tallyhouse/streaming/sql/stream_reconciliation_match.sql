-- uses: stg_payment_events, stg_reconciliations
WITH entries AS (
    FROM stg_reconciliations
    QUALIFY reconciliation_id = min(reconciliation_id) OVER (PARTITION BY invoice_id, reconciled_at)
),
paired AS (
    SELECT *, reconciled_at <= event_ts + to_hours(96) AS in_time
    FROM (FROM stg_payment_events WHERE event_type = 'captured') AS captures
    ASOF LEFT JOIN (SELECT * RENAME (invoice_id AS booked_for) FROM entries)
        ON invoice_id = booked_for AND event_ts <= reconciled_at
)
SELECT
    event_id,
    invoice_id,
    event_ts AS captured_at,
    if(in_time, reconciliation_id, NULL) AS reconciliation_id,
    if(in_time, reconciled_at, NULL) AS reconciled_at,
    if(in_time, reconciliation_status, NULL) AS reconciliation_status,
    if(in_time, 'in_time', if(event_ts + to_hours(96) < '2026-03-31', 'overdue', 'waiting'))
        AS timeliness
FROM paired
