"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

# Compares shingles as strings and computes the exact overlap of every pair that shares one.
NGRAM_JACCARD_JOIN = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM words
), shingles AS (
    SELECT DISTINCT doc_id, unnest(shingles) AS shingle FROM sets WHERE doc_id IS NOT NULL
), sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT links.doc_id, reached FROM links JOIN reach ON reach.doc_id = links.other
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id,
    coalesce(n_links, 0) AS n_links, n_rows
FROM (SELECT doc_id, count(*) AS n_rows FROM documents GROUP BY doc_id)
JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id) USING (doc_id)
UNION ALL
SELECT NULL, coalesce(len(shingles), 0), NULL, 0, 1 FROM sets WHERE doc_id IS NULL
"""
