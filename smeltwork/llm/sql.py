"""DuckDB SQL that states what a corpus query returns. The tests compare the two."""

NEAR_DUPLICATE_TEXTS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, sign(len(words))))]
    ) AS shingles, len(shingles) AS size
    FROM texts
), members AS (SELECT doc_id, size, unnest(shingles) AS shingle FROM sets), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT other_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, size AS n_shingles, min(origin) AS component_id FROM sets JOIN reached USING (doc_id) GROUP BY 1, 2
"""
