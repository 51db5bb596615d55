-- The basic measurements of the quality ledger, and whether a text is too short or too repetitive.
WITH split AS (
    SELECT
        doc_id,
        ifnull(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [x FOR x IN split(whole, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT
        doc_id,
        place,
        list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS five
    FROM placed
),
repeated AS (
    FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS words_in_repeats
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    ifnull(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    ifnull(words_in_repeats, 0) AS n_repeat_words,
    n_words < 10 OR 5 * n_repeat_words > n_words AS base_failed
FROM split
LEFT JOIN covered USING (doc_id)
