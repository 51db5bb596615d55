-- uses: delivered_values
SELECT
    table_name,
    delivery_id,
    replace(
        arg_min(rule, list_position(['not_null', 'too_long', 'malformed', 'overflow'], rule)),
        'not_null',
        'missing_value'
    ) AS defect
FROM delivered_values
GROUP BY ALL
