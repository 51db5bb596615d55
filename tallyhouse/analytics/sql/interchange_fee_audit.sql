-- uses: industry_captures, stg_interchange_rates
WITH rated AS (
    SELECT
        event_id,
        amount::DECIMAL(20, 2) AS amount,
        interchange_fee,
        last(rate_bps ORDER BY effective_from, rate_id) FILTER (card_network = 'visa') AS visa_bps,
        last(rate_bps ORDER BY effective_from, rate_id) FILTER (card_network = 'mastercard')
            AS mastercard_bps
    FROM industry_captures AS c
    LEFT JOIN stg_interchange_rates AS r
        ON r.industry = c.industry AND rate_bps NOTNULL AND effective_from <= event_ts::DATE
    GROUP BY ALL
)
SELECT
    event_id,
    interchange_fee,
    round(amount * ifnull(visa_bps, 250) * 0.0001, 4)::DECIMAL(22, 4) AS visa_fee,
    round(amount * ifnull(mastercard_bps, 250) * 0.0001, 4)::DECIMAL(22, 4) AS mastercard_fee,
    CASE
        WHEN amount ISNULL OR interchange_fee ISNULL THEN 'not_checkable'
        WHEN interchange_fee = visa_fee THEN if(visa_fee = mastercard_fee, 'either', 'visa')
        WHEN interchange_fee = mastercard_fee THEN 'mastercard'
        WHEN interchange_fee IN (100 * visa_fee, 100 * mastercard_fee) THEN 'mis_scaled'
        ELSE 'unexplained'
    END AS verdict
FROM rated
