WITH texts AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)
), item_windows AS (
    SELECT item_id, least(len(words), 13) AS length, array_to_string(words[start:start + 12], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS start FROM texts WHERE is_item AND len(words) > 0)
), document_windows AS (
    SELECT doc_id, start, array_to_string(words[start:start + length - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM texts WHERE NOT is_item),
        (SELECT DISTINCT length FROM item_windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + length)) AS place
        FROM document_windows JOIN item_windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE NOT is_item
