WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM split
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, len(shingles) AS n_shingles, doc_id AS other FROM sets
    UNION SELECT doc_id, n_shingles, b FROM reach JOIN links ON a = other
), degrees AS (
    SELECT a AS doc_id, count(*) AS degree FROM links WHERE a != b GROUP BY a
)
SELECT doc_id, n_shingles, min(other) AS component_id, coalesce(degree, 0) AS n_links
FROM reach LEFT JOIN degrees USING (doc_id)
GROUP BY ALL
