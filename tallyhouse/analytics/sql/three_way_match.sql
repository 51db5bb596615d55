-- uses: stg_payment_events
WITH entries AS (
    SELECT invoice_id, amount, true AS is_capture
    FROM stg_payment_events
    WHERE event_type = 'captured'
    UNION ALL
    SELECT invoice_id, payment_amount_received, false FROM raw_reconciliations
)
SELECT
    invoice_id, smb_id, invoice_amount,
    count(*) FILTER (is_capture) AS captures,
    ifnull(sum(amount) FILTER (is_capture), 0)::DECIMAL(22, 2) AS captured_amount,
    count(*) FILTER (NOT is_capture) AS records,
    ifnull(sum(amount) FILTER (NOT is_capture), 0)::DECIMAL(22, 2) AS received_amount,
    CASE
        WHEN captures = 0 THEN 'booked_not_captured'
        WHEN records = 0 THEN 'captured_not_booked'
        WHEN invoice_amount ISNULL THEN 'no_invoice_amount'
        WHEN captured_amount <> invoice_amount
            THEN if(captured_amount > invoice_amount, 'over_captured', 'under_captured')
        WHEN received_amount <> captured_amount
            THEN if(received_amount > captured_amount, 'over_booked', 'under_booked')
    END AS finding
FROM raw_invoices
JOIN entries USING (invoice_id)
GROUP BY invoice_id, smb_id, invoice_amount
HAVING finding NOTNULL
