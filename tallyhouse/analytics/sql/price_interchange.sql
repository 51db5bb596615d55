-- uses: industry_captures, stg_interchange_rates
SELECT
    event_id,
    c.card_network,
    c.industry,
    amount,
    ifnull(r.rate_bps, 250) AS rate_bps,
    r.rate_bps ISNULL AS used_default,
    round(amount::DECIMAL(20, 2) * ifnull(r.rate_bps, 250) * 0.0001, 4)::DECIMAL(22, 4)
        AS priced_fee
FROM (
    SELECT
        *, if(('0x' || md5(virtual_card_id)[8])::INT & 1 = 0, 'visa', 'mastercard') AS card_network
    FROM industry_captures
) AS c
LEFT JOIN stg_interchange_rates AS r
    ON r.card_network = c.card_network AND r.industry = c.industry AND r.rate_bps NOTNULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY rate_id DESC) = 1
