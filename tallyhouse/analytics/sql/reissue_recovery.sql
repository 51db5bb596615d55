-- uses: stg_payment_events
WITH dated AS (
    SELECT
        *,
        min(event_ts) FILTER (event_type = 'expired') OVER (PARTITION BY invoice_id) AS expired_at
    FROM stg_payment_events
),
expiries AS (
    SELECT
        invoice_id,
        expired_at,
        count(DISTINCT virtual_card_id) FILTER (event_type = 'reissued') AS replacement_cards,
        min(event_ts) FILTER (event_type = 'captured' AND event_ts >= expired_at) AS recovered_at
    FROM dated
    WHERE expired_at NOTNULL
    GROUP BY invoice_id, expired_at
)
SELECT
    date_trunc('month', expired_at)::DATE AS expiry_month,
    replacement_cards,
    count(*) AS invoices,
    count(recovered_at) AS recovered_invoices,
    ifnull(sum(invoice_amount) FILTER (recovered_at NOTNULL), 0)::DECIMAL(22, 2)
        AS recovered_amount,
    ifnull(sum(invoice_amount) FILTER (recovered_at ISNULL), 0)::DECIMAL(22, 2)
        AS unrecovered_amount,
    avg(date_diff('microsecond', expired_at, recovered_at)) / 3.6e9 AS avg_hours_to_recover
FROM expiries
JOIN raw_invoices USING (invoice_id)
GROUP BY ALL
