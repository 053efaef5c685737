WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size FROM (
        SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
        FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM texts WHERE len(words) > 0))
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner, one.size, 2 * count(*) = one.size + other.size AS is_copy
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached(doc_id, root) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT partner, root FROM reached JOIN links USING (doc_id) WHERE root < partner
), linked AS (
    SELECT doc_id, size, min(partner) FILTER (is_copy) AS first_copy, count(*) - 1 AS others FROM links GROUP BY ALL
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(first_copy, doc_id) AS representative_id,
    coalesce(others, 0) AS n_links
FROM (SELECT doc_id, min(root) AS component_id FROM reached GROUP BY doc_id) LEFT JOIN linked USING (doc_id)
