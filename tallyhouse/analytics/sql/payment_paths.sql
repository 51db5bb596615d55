-- uses: stg_payment_events
WITH marked AS (
    SELECT *, event_type IS DISTINCT FROM lag(event_type) OVER journey AS starts_step
    FROM stg_payment_events
    WHERE event_type NOTNULL
    WINDOW journey AS (PARTITION BY invoice_id ORDER BY event_ts, event_id)
),
journeys AS (
    SELECT
        invoice_id,
        string_agg(event_type, '>' ORDER BY event_ts, event_id) FILTER (starts_step) AS steps,
        date_diff('microsecond', min(event_ts), max(event_ts)) / 3.6e9 AS hours
    FROM marked
    GROUP BY invoice_id
)
SELECT
    ifnull(steps, '') AS path,
    count(*) AS invoices,
    100 * invoices / sum(invoices) OVER () AS share_pct,
    ifnull(sum(invoice_amount), 0)::DECIMAL(22, 2) AS invoiced_amount,
    median(hours) AS median_hours
FROM raw_invoices
LEFT JOIN journeys USING (invoice_id)
GROUP BY path
