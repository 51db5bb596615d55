-- uses: data_quality_suite
SELECT
    count(*) AS events,
    (SELECT count(churned_at) FROM raw_smbs) AS churned_smbs,
    (SELECT observed FROM data_quality_suite WHERE check_name = 'fee_ratio') AS bad_fees,
    (SELECT observed FROM data_quality_suite WHERE check_name = 'card_issuance') AS orphan_cards,
    (SELECT count(*) FROM data_quality_suite WHERE NOT passed) AS failed_checks,
    ifnull(sum(interchange_fee) FILTER (event_type = 'captured'), 0)::DECIMAL(28, 4)
        AS captured_fees
FROM raw_payment_events
