-- uses: fct_invoices
WITH last_captured AS (
    SELECT invoice_id, max(event_ts) AS captured_at
    FROM stg_payment_events
    WHERE event_type = 'captured'
    GROUP BY invoice_id
),
scores AS (
    SELECT
        smb_id,
        count(invoice_id) AS invoices,
        count(DISTINCT payer_id) AS payers,
        count(*) FILTER (was_captured) AS captured_invoices,
        count(*) FILTER (was_chargebacked) AS chargebacked_invoices,
        ifnull(sum(invoice_amount) FILTER (was_captured), 0)::DECIMAL(22, 2) AS gmv,
        ifnull(sum(total_interchange_fee), 0)::DECIMAL(22, 4) AS revenue,
        max(captured_at) AS last_captured_at
    FROM raw_smbs
    LEFT JOIN fct_invoices USING (smb_id)
    LEFT JOIN last_captured USING (invoice_id)
    GROUP BY smb_id
)
SELECT
    *,
    row_number() OVER ranking AS revenue_rank,
    100 * (sum(revenue) OVER ranking)::DOUBLE / nullif(sum(revenue) OVER (), 0)
        AS cumulative_revenue_pct
FROM scores
WINDOW ranking AS (ORDER BY revenue DESC, smb_id)
