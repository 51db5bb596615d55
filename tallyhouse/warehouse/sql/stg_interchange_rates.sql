SELECT
    * EXCLUDE (effective_from)
    REPLACE (lower(card_network) AS card_network, lower(industry) AS industry),
    CAST(rate_bps * 0.0001 AS DECIMAL(14, 4)) AS rate_decimal,
    effective_from
FROM raw_interchange_rates
