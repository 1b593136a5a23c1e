-- Per document, its words that lie in a ten-word window of a benchmark item, and those items.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), runs AS (
    SELECT doc_id, item_id, n, place, list(word) OVER (
        PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (
        SELECT doc_id, item_id, text_no, len(words) AS n,
            unnest(words) AS word, unnest(range(len(words))) AS place
        FROM worded
    )
), windows AS (
    SELECT item_id, run, len(run) AS width FROM runs
    WHERE item_id IS NOT NULL AND width = least(n, 10)
), occurrences AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
    FROM (
        SELECT doc_id, place, width, run[:width] AS run
        FROM runs, (SELECT DISTINCT width FROM windows) WHERE item_id IS NULL
    ) JOIN windows USING (width, run)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM occurrences GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE item_id IS NULL
