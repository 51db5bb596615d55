-- uses: repair_fee_scale, orphan_cards
WITH sizes(table_name, observed) AS (
    SELECT 'raw_smbs', count(*) FROM raw_smbs
    UNION ALL SELECT 'raw_acquisitions', count(*) FROM raw_acquisitions
    UNION ALL SELECT 'raw_interchange_rates', count(*) FROM raw_interchange_rates
    UNION ALL SELECT 'raw_invoices', count(*) FROM raw_invoices
    UNION ALL SELECT 'raw_payment_events', count(*) FROM raw_payment_events
    UNION ALL SELECT 'raw_reconciliations', count(*) FROM raw_reconciliations
),
violations(check_name, table_name, observed) AS (
    SELECT 'unique_key', 'raw_smbs', count(DISTINCT smb_id)
    FROM (FROM raw_smbs QUALIFY count(*) OVER (PARTITION BY smb_id) > 1)
    UNION ALL
    SELECT 'unique_key', 'raw_invoices', count(DISTINCT invoice_id)
    FROM (FROM raw_invoices QUALIFY count(*) OVER (PARTITION BY invoice_id) > 1)
    UNION ALL
    SELECT 'unique_key', 'raw_payment_events', count(DISTINCT event_id)
    FROM (FROM raw_payment_events QUALIFY count(*) OVER (PARTITION BY event_id) > 1)
    UNION ALL
    SELECT 'missing_parent', 'raw_payment_events', count(*)
    FROM raw_payment_events ANTI JOIN raw_invoices USING (invoice_id)
    UNION ALL
    SELECT 'missing_parent', 'raw_invoices', count(*)
    FROM raw_invoices ANTI JOIN raw_smbs USING (smb_id)
    UNION ALL
    SELECT 'positive_amount', 'raw_invoices', count(*) FROM raw_invoices WHERE invoice_amount <= 0
    UNION ALL
    SELECT 'activation_order', 'raw_smbs', count(*) FROM raw_smbs WHERE activated_at < enrolled_at
    UNION ALL
    SELECT 'time_window', 'raw_payment_events', count(*)
    FROM raw_payment_events
    WHERE event_type <> 'chargeback' AND event_ts NOT BETWEEN '2024-10-01' AND '2026-05-01'
    UNION ALL
    SELECT 'fee_ratio', 'raw_payment_events', count(*) FROM repair_fee_scale WHERE was_repaired
    UNION ALL
    SELECT 'card_issuance', 'raw_payment_events', count(*) FROM orphan_cards
)
SELECT *, observed = 0 AS passed FROM violations
UNION ALL
SELECT 'non_empty', *, observed > 0 FROM sizes
UNION ALL
SELECT 'row_count', *, observed BETWEEN 4800 AND 5100 FROM sizes WHERE table_name = 'raw_smbs'
UNION ALL
SELECT 'row_count', *, observed > 100000 FROM sizes WHERE table_name = 'raw_payment_events'
