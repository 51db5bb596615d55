WITH problems AS (
    SELECT event_id, 'no_card' AS problem FROM raw_payment_events WHERE virtual_card_id ISNULL
    UNION ALL
    SELECT event_id, 'no_invoice' FROM raw_payment_events ANTI JOIN raw_invoices USING (invoice_id)
    UNION ALL
    SELECT event_id, 'no_smb' FROM raw_payment_events ANTI JOIN raw_smbs USING (smb_id)
    UNION ALL
    SELECT event_id, 'other_smb'
    FROM raw_payment_events AS e JOIN raw_invoices AS i USING (invoice_id)
    WHERE e.smb_id <> i.smb_id
    UNION ALL
    SELECT event_id, 'before_invoice'
    FROM raw_payment_events JOIN raw_invoices USING (invoice_id)
    WHERE event_ts < invoice_sent_at
    UNION ALL
    SELECT event_id, 'shared_card'
    FROM raw_payment_events
    WHERE virtual_card_id NOTNULL
    QUALIFY count(DISTINCT invoice_id) OVER (PARTITION BY virtual_card_id) > 1
)
SELECT event_id, problem, invoice_id, smb_id, virtual_card_id
FROM problems
JOIN raw_payment_events USING (event_id)
