WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION
    SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, row_number() OVER () AS text_no,
        regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM texts
), shingles AS MATERIALIZED (
    SELECT is_item, id, text_no, total, place, string_agg(word, ' ') OVER (
        PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (
        SELECT * EXCLUDE (words), len(words) AS total, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM split
    )
    QUALIFY place <= greatest(total - 4, 1)
), units AS (
    -- Unit 0 is the whole item, and unit n the 13 words from its nth on.
    SELECT text_no, 0 AS unit, shingle FROM shingles WHERE is_item
    UNION
    SELECT text_no, unnest(range(greatest(place - 8, 1), least(place, total - 12) + 1)), shingle
    FROM shingles WHERE is_item
), items AS (
    SELECT *, count(*) OVER (PARTITION BY text_no, unit) AS size FROM units
), held AS (
    SELECT id, shingle FROM shingles WHERE NOT is_item
    UNION
    SELECT id, unnest([array_to_string(words[n:n + width - 1], ' ')
        FOR n IN range(1, len(words) - width + 2)])
    FROM split, (SELECT DISTINCT len(words) AS width FROM split WHERE is_item)
    WHERE NOT is_item AND width BETWEEN 1 AND 4
), shares AS (
    SELECT d.id AS doc_id, i.text_no, i.unit, i.size, count(*) AS shared
    FROM held d JOIN items i USING (shingle)
    GROUP BY ALL
), leaks AS (
    SELECT doc_id, max(shared / size) FILTER (unit = 0) AS containment
    FROM shares
    GROUP BY doc_id, text_no
    HAVING bool_or(100 * shared >= 80 * size)
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
