-- uses: mart_reconciliation_exceptions
SELECT
    invoice_id,
    size_tier,
    (row_number() OVER ranking)::INT AS priority,
    smb_id, exception_type, captured_at, amount_at_risk
FROM (
    SELECT
        *,
        ifnull(abs(ifnull(amount_received, 0) - invoice_amount), 0)::DECIMAL(13, 2)
            AS amount_at_risk
    FROM mart_reconciliation_exceptions
)
WINDOW ranking AS (PARTITION BY size_tier ORDER BY amount_at_risk DESC, captured_at, invoice_id)
QUALIFY priority <= 100
