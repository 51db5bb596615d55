WITH deliveries(table_name, id, delivery_id, received_at, written) AS (
    SELECT 'inbound_invoices', invoice_id, delivery_id, received_at, invoice_sent_at
    FROM inbound_invoices ANTI JOIN raw_invoices USING (invoice_id)
    UNION ALL
    SELECT 'inbound_payment_events', event_id, delivery_id, received_at, event_ts
    FROM inbound_payment_events ANTI JOIN raw_payment_events USING (event_id)
    UNION ALL
    SELECT 'inbound_reconciliations', reconciliation_id, delivery_id, received_at, reconciled_at
    FROM inbound_reconciliations ANTI JOIN raw_reconciliations USING (reconciliation_id)
),
records AS (
    SELECT
        table_name,
        received_at,
        try_cast(written AS TIMESTAMP) AS parsed,
        if(parsed::VARCHAR = written AND len(written) = 19, parsed, NULL) AS happened,
        if(happened <= received_at, happened, NULL) AS moment
    FROM deliveries
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY received_at, delivery_id) = 1
),
compared AS (
    SELECT
        *,
        date_diff('microsecond', moment, received_at) / 3600e6 AS hours,
        max(moment) OVER (
            PARTITION BY table_name ORDER BY received_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
        ) AS latest_before
    FROM records
)
SELECT
    table_name,
    received_at::DATE AS received_date,
    count(*) AS records,
    count(*) - count(happened) AS undated,
    count(happened) - count(moment) AS ahead,
    count(moment) AS measured,
    count(*) FILTER (hours > 1) AS over_1h,
    count(*) FILTER (hours > 24) AS over_24h,
    count(*) FILTER (moment < date_trunc('month', received_at)) AS earlier_month,
    count(*) FILTER (moment < latest_before) AS out_of_order,
    max(hours) AS max_delay_hours
FROM compared
GROUP BY ALL
