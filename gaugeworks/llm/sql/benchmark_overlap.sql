-- Every window of every item, tried at every word of every document.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), starts AS (
    SELECT is_item, id, len(words) AS n_words, generate_subscripts(words, 1) AS start,
           unnest(words) AS word
    FROM texts
), ahead AS (
    SELECT is_item, id, n_words, start, list(word) OVER (
        PARTITION BY is_item, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM starts
), item_windows AS (
    SELECT id AS item_id, words FROM ahead WHERE is_item AND len(words) = least(n_words, 10)
), passages AS (
    SELECT id, start, words[:size] AS words
    FROM ahead JOIN (SELECT DISTINCT len(words) AS size FROM item_windows) ON len(words) >= size
    WHERE NOT is_item
), covered AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(start, start + len(words))) AS place
    FROM passages JOIN item_windows USING (words)
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM covered GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(hits.n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
