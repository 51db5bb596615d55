-- Every value of every distinct delivery, with its column's declaration and the rule it breaks.
WITH declared(column_name, kind, size) AS (
    VALUES
        ('smb_id', 'text', 20), ('business_name', 'text', 200), ('industry', 'text', 50),
        ('state', 'text', 2), ('size_tier', 'text', 10), ('invoice_id', 'text', 20),
        ('payer_id', 'text', 20), ('event_id', 'text', 20), ('virtual_card_id', 'text', 20),
        ('event_type', 'text', 20), ('decline_reason', 'text', 50),
        ('chargeback_reason', 'text', 50), ('reconciliation_id', 'text', 20),
        ('reconciliation_status', 'text', 20), ('source_system', 'text', 20),
        ('enrolled_at', 'time', 0), ('activated_at', 'time', 0), ('churned_at', 'time', 0),
        ('invoice_sent_at', 'time', 0), ('event_ts', 'time', 0), ('reconciled_at', 'time', 0),
        ('due_date', 'date', 0),
        ('invoice_amount', 'number', 2), ('amount', 'number', 2), ('interchange_fee', 'number', 4),
        ('payment_amount_received', 'number', 2)
),
delivered AS (
    SELECT 'inbound_smbs' AS table_name, 'smb_id' AS key_name, *
    FROM inbound_smbs UNPIVOT INCLUDE NULLS (
        given FOR column_name IN (COLUMNS(* EXCLUDE (delivery_id, received_at)))
    )
    UNION
    SELECT 'inbound_invoices', 'invoice_id', *
    FROM inbound_invoices UNPIVOT INCLUDE NULLS (
        given FOR column_name IN (COLUMNS(* EXCLUDE (delivery_id, received_at)))
    )
    UNION
    SELECT 'inbound_payment_events', 'event_id', *
    FROM inbound_payment_events UNPIVOT INCLUDE NULLS (
        given FOR column_name IN (COLUMNS(* EXCLUDE (delivery_id, received_at)))
    )
    UNION
    SELECT 'inbound_reconciliations', 'reconciliation_id', *
    FROM inbound_reconciliations UNPIVOT INCLUDE NULLS (
        given FOR column_name IN (COLUMNS(* EXCLUDE (delivery_id, received_at)))
    )
)
SELECT
    delivered.*,
    CASE
        WHEN given ISNULL THEN if(
            column_name IN (key_name, 'enrolled_at', 'invoice_sent_at', 'event_ts'),
            'not_null',
            NULL
        )
        WHEN kind = 'text' THEN if(length(given) > size, 'too_long', NULL)
        WHEN kind = 'time' THEN if(
            length(given) = 19 AND TRY_CAST(given AS TIMESTAMP)::TEXT = given, NULL, 'malformed'
        )
        WHEN kind = 'date' THEN if(
            length(given) = 10 AND TRY_CAST(given AS DATE)::TEXT = given, NULL, 'malformed'
        )
        WHEN NOT regexp_full_match(given, '-?[0-9]+(\.[0-9]+)?') THEN 'malformed'
        WHEN (
            abs(TRY_CAST(regexp_extract(given, '[0-9]+(\.[0-9]{1,5})?') AS DECIMAL(38, 5)))
            < if(size = 2, 9999999999.995, 99999999.99995)
        ) IS NOT TRUE THEN 'overflow'
    END AS rule
FROM delivered
JOIN declared USING (column_name)
