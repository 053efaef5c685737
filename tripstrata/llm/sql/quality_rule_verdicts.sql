WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, start, array_to_string(words[start:start + 4], ' ') AS phrase
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 3)) AS start FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM windows) GROUP BY doc_id
), lines AS (
    SELECT doc_id, source, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS n_words,
        regexp_replace(regexp_replace(lower(line), '[[:space:][:punct:]]+', '', 'g'), '\d+', '0', 'g') AS normal
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line FROM texts)
), judged_lines AS (
    SELECT *, normal != '' AND count(DISTINCT doc_id) OVER (PARTITION BY source, normal) > greatest(3, least(20,
        0.05 * count(DISTINCT doc_id) FILTER (normal != '') OVER (PARTITION BY source))) AS removed
    FROM lines
), line_counts AS (
    SELECT doc_id, count(line) FILTER (n_words > 0) - count(DISTINCT line) FILTER (n_words > 0) AS n_dup_lines,
        count(*) FILTER (removed) AS n_removed_lines, coalesce(sum(n_words) FILTER (NOT removed), 0) AS words_left
    FROM judged_lines GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words, n_removed_lines, words_left
    FROM texts JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND words_left >= greatest(10, 0.3::DOUBLE * n_words) AS kept, n_removed_lines
FROM counts
