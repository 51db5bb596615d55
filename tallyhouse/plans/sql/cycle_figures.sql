-- uses: data_quality_suite, build_warehouse
SELECT table_name, check_name AS measure, observed::DECIMAL(28, 4) AS value, passed
FROM data_quality_suite
UNION ALL SELECT model, 'row_count', row_count, NULL FROM build_warehouse
UNION ALL SELECT model, 'control_total', control_total, NULL FROM build_warehouse
UNION ALL SELECT 'raw_smbs', 'churned', count(churned_at), NULL FROM raw_smbs
