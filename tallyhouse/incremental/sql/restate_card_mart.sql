-- uses: mart_virtual_card_lifecycle, rebuilt_card_mart
WITH editions AS (
    SELECT *, false AS is_after FROM mart_virtual_card_lifecycle
    UNION ALL
    SELECT *, true FROM rebuilt_card_mart
),
changed AS (SELECT * EXCLUDE (is_after) FROM editions GROUP BY ALL HAVING count(*) = 1)
SELECT
    issue_month,
    sum(if(is_after, 0, total_vcs))::BIGINT AS total_vcs_before,
    sum(if(is_after, total_vcs, 0))::BIGINT AS total_vcs_after,
    sum(if(is_after, 0, first_time_successes))::BIGINT AS first_time_successes_before,
    sum(if(is_after, first_time_successes, 0))::BIGINT AS first_time_successes_after,
    sum(if(is_after, 0, chargebacked_count))::BIGINT AS chargebacked_count_before,
    sum(if(is_after, chargebacked_count, 0))::BIGINT AS chargebacked_count_after,
    ifnull(sum(gmv_captured) FILTER (NOT is_after), 0)::DECIMAL(22, 2) AS gmv_captured_before,
    ifnull(sum(gmv_captured) FILTER (is_after), 0)::DECIMAL(22, 2) AS gmv_captured_after,
    issue_month IN (SELECT issue_month FROM changed) AS restated
FROM editions
GROUP BY issue_month
