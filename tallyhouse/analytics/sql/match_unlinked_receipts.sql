WITH unlinked AS (FROM raw_reconciliations ANTI JOIN raw_invoices USING (invoice_id)),
unbooked AS (FROM raw_invoices ANTI JOIN raw_reconciliations USING (invoice_id)),
closest AS (
    SELECT
        reconciliation_id,
        captures.invoice_id,
        event_id,
        event_ts,
        payment_amount_received - amount AS delta
    FROM unlinked
    JOIN (FROM raw_payment_events SEMI JOIN unbooked USING (invoice_id)) AS captures
        ON reconciled_at BETWEEN event_ts AND event_ts + INTERVAL 96 HOUR
    WHERE lower(event_type) = 'captured' AND amount > 0 AND abs(delta) * 50 <= amount
    QUALIFY abs(delta) = min(abs(delta)) OVER (PARTITION BY reconciliation_id)
),
proposals AS (
    SELECT *, count(DISTINCT invoice_id) OVER (PARTITION BY reconciliation_id) AS invoices
    FROM closest
    QUALIFY row_number() OVER (PARTITION BY reconciliation_id ORDER BY event_ts DESC, event_id) = 1
)
SELECT
    reconciliation_id,
    ifnull(invoices, 0) AS candidates,
    proposals.invoice_id AS proposed_invoice_id,
    event_id,
    delta::DECIMAL(13, 2) AS amount_delta,
    CASE
        WHEN invoices IS NULL THEN 'no_candidate'
        WHEN count(*) OVER (PARTITION BY proposals.invoice_id) > 1 THEN 'contested'
        WHEN invoices > 1 THEN 'ambiguous'
        ELSE 'unique'
    END AS verdict
FROM unlinked
LEFT JOIN proposals USING (reconciliation_id)
