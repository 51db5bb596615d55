-- Every value of every raw table as text, and one uncounted row per column to keep empty tables.
WITH columns AS (
    SELECT table_name, column_name, column_type = 'VARCHAR' AS is_text
    FROM (
        SELECT 'raw_smbs' AS table_name, * FROM (DESCRIBE raw_smbs)
        UNION ALL SELECT 'raw_acquisitions', * FROM (DESCRIBE raw_acquisitions)
        UNION ALL SELECT 'raw_interchange_rates', * FROM (DESCRIBE raw_interchange_rates)
        UNION ALL SELECT 'raw_invoices', * FROM (DESCRIBE raw_invoices)
        UNION ALL SELECT 'raw_payment_events', * FROM (DESCRIBE raw_payment_events)
        UNION ALL SELECT 'raw_reconciliations', * FROM (DESCRIBE raw_reconciliations)
    )
),
cells AS (
    FROM (
        SELECT 'raw_smbs' AS table_name, #1 AS record, COLUMNS(*)::TEXT
        FROM raw_smbs
        UNION ALL BY NAME
        SELECT 'raw_acquisitions' AS table_name, #1 AS record, COLUMNS(*)::TEXT
        FROM raw_acquisitions
        UNION ALL BY NAME
        SELECT 'raw_interchange_rates' AS table_name, #1 AS record, COLUMNS(*)::TEXT
        FROM raw_interchange_rates
        UNION ALL BY NAME
        SELECT 'raw_invoices' AS table_name, #1 AS record, COLUMNS(*)::TEXT
        FROM raw_invoices
        UNION ALL BY NAME
        SELECT 'raw_payment_events' AS table_name, #1 AS record, COLUMNS(*)::TEXT
        FROM raw_payment_events
        UNION ALL BY NAME
        SELECT 'raw_reconciliations' AS table_name, #1 AS record, COLUMNS(*)::TEXT
        FROM raw_reconciliations
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, record))))
)
SELECT columns.*, record, cell, cells.table_name NOTNULL AS counted
FROM columns
LEFT JOIN cells USING (table_name, column_name)
