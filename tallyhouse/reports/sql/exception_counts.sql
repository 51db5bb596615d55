-- uses: mart_reconciliation_exceptions
SELECT
    exception_type,
    size_tier,
    count(*) AS exceptions,
    ifnull(sum(invoice_amount), 0)::DECIMAL(22, 2) AS invoiced_amount,
    ifnull(sum(abs(reconciliation_delta)), 0)::DECIMAL(22, 2) AS absolute_delta
FROM mart_reconciliation_exceptions
GROUP BY exception_type, size_tier
