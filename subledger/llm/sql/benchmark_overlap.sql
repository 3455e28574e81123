WITH item_words AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, size, words[first:first + size - 1] AS phrase
    FROM (
        SELECT *, least(len(words), 10) AS size, unnest(range(1, len(words) - size + 2)) AS first
        FROM item_words
        WHERE len(words) > 0
    )
), document_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS first, unnest(words) AS word FROM document_words
), passages AS (
    SELECT doc_id, first, ahead[:size] AS phrase
    FROM (
        SELECT doc_id, first, list(word) OVER (
            PARTITION BY doc_id ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM places
    ) JOIN (SELECT DISTINCT size FROM windows) ON size <= len(ahead)
), hits AS (
    SELECT doc_id, item_id::TEXT AS item, unnest(range(first, first + size)) AS place
    FROM passages JOIN windows USING (phrase)
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM document_words) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
