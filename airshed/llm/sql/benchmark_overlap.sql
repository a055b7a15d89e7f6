-- Compares every run of document words with every window of the benchmark.
WITH texts AS (
    SELECT row_number() OVER () AS text_no, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, NULL, item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT text_no, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), places AS MATERIALIZED (
    SELECT text_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split WHERE text_no IS NOT NULL
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM split WHERE text_no IS NULL AND len(words) > 0
), runs AS (
    SELECT text_no, place,
        list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING)
            AS ahead,
        unnest((SELECT list(DISTINCT size) FROM windows)) AS size
    FROM places
), hits AS (
    SELECT text_no, item_id, unnest(range(place, place + windows.size)) AS place
    FROM runs JOIN windows ON ahead[1:runs.size] = passage
), found AS (
    SELECT text_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY text_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (text_no)
WHERE text_no IS NOT NULL
