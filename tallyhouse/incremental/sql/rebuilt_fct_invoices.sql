-- uses: all_invoices, all_events, all_reconciliations
WITH raw_invoices AS (FROM all_invoices),
raw_payment_events AS (FROM all_events),
raw_reconciliations AS (FROM all_reconciliations)
FROM (${fct_invoices})
