-- uses: raw_values
WITH columns AS (
    SELECT DISTINCT
        table_name,
        column_name,
        is_text,
        ends_with(table_name, '_' || replace(column_name, '_id', 's')) AS is_key,
        CASE
            WHEN column_name = 'business_name' THEN 200
            WHEN column_name = 'campaign' THEN 100
            WHEN column_name IN ('industry', 'decline_reason', 'chargeback_reason') THEN 50
            WHEN column_name = 'channel' THEN 30
            WHEN column_name = 'size_tier' THEN 10
            WHEN column_name = 'state' THEN 2
            ELSE 20
        END AS longest
    FROM raw_values
),
rules AS (
    SELECT *, 'primary_key' AS rule FROM columns WHERE is_key
    UNION ALL
    SELECT *, 'not_null' FROM columns
    WHERE is_key OR column_name IN ('enrolled_at', 'acquired_at', 'invoice_sent_at', 'event_ts')
    UNION ALL
    SELECT *, 'too_long' FROM columns WHERE is_text
    UNION ALL
    SELECT *, 'foreign_key' FROM columns
    WHERE column_name = 'smb_id' AND table_name IN ('raw_acquisitions', 'raw_invoices')
        OR column_name = 'invoice_id' AND NOT is_key
),
judged AS (
    SELECT
        table_name,
        column_name,
        rule,
        record,
        counted AND (cell IS NOT NULL OR rule = 'not_null') AS checked,
        CASE
            WHEN rule = 'not_null' THEN cell IS NULL
            WHEN rule = 'too_long' THEN length(cell) > longest
            WHEN rule = 'primary_key' THEN count(*) OVER (PARTITION BY table_name, rule, cell) > 1
            WHEN column_name = 'smb_id' THEN (cell IN (SELECT smb_id FROM raw_smbs)) IS NOT TRUE
            ELSE (cell IN (SELECT invoice_id FROM raw_invoices)) IS NOT TRUE
        END AS broken
    FROM rules
    JOIN raw_values USING (table_name, column_name)
)
SELECT
    table_name,
    column_name,
    rule,
    count(*) FILTER (checked) AS rows_checked,
    count(*) FILTER (checked AND broken) AS violations,
    min(record) FILTER (checked AND broken) AS first_offender
FROM judged
GROUP BY ALL
