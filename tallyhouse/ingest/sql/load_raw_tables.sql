-- uses: raw_values
SELECT
    table_name,
    column_name,
    count(*) FILTER (counted) AS row_count,
    count(*) FILTER (counted AND cell ISNULL) AS null_count,
    max(length(cell)) FILTER (is_text)::INT AS max_length
FROM raw_values
GROUP BY ALL
