-- uses: exception_counts
SELECT
    *,
    100 * invoiced_amount::DOUBLE / nullif(sum(invoiced_amount) OVER of_type, 0)
        AS invoiced_share_pct,
    100 * absolute_delta::DOUBLE / nullif(sum(absolute_delta) OVER of_type, 0) AS delta_share_pct
FROM exception_counts
WINDOW of_type AS (PARTITION BY exception_type)
