-- uses: mart_reconciliation_exceptions
SELECT
    exception_type,
    severity_order,
    count(*) FILTER (size_tier = 'small') AS small,
    count(*) FILTER (size_tier = 'mid') AS mid,
    count(*) FILTER (size_tier = 'large') AS large,
    small + mid + large AS total
FROM mart_reconciliation_exceptions
JOIN (VALUES ('unmatched', 1), ('partial_large_delta', 2), ('partial_small_delta', 3))
    AS shown(exception_type, severity_order) USING (exception_type)
GROUP BY exception_type, severity_order
