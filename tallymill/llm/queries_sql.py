"""Brute-force DuckDB reference implementations of the `queries` that are expressible in SQL."""


def _build_shingles_sql(table: str, key: str, words_expr: str, width: int) -> str:
    return f"""
    SELECT DISTINCT {key}, unnest(list_transform(
        range(1, greatest(len(words) - {width} + 1, 1) + 1),
        lambda start: array_to_string(words[start : start + {width} - 1], ' '))) AS shingle
    FROM (SELECT {key}, {words_expr} AS words FROM {table}) WHERE len(words) > 0"""


SPACED_WORDS = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+')"""
PLAIN_WORDS = r"regexp_extract_all(lower(text), '[\pL\pM\pN]+')"

BENCHMARK_LEAKS = f"""
WITH held AS ({_build_shingles_sql("documents", "doc_id", PLAIN_WORDS, 5)}),
wanted AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS size
    FROM ({_build_shingles_sql("benchmark", "item_id", PLAIN_WORDS, 5)}))
SELECT doc_id, item_id, count(*) AS shared_shingles, count(*) / size AS containment
FROM held JOIN wanted USING (shingle)
GROUP BY doc_id, item_id, size HAVING containment >= 0.8
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE sets AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM ({_build_shingles_sql("documents", "doc_id", SPACED_WORDS, 3)})),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id AS start, doc_id FROM documents
    UNION SELECT start, other FROM reach JOIN links USING (doc_id))
SELECT start AS doc_id, coalesce(size, 0) AS n_shingles, min(reach.doc_id) AS component_id
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) sizes ON sizes.doc_id = start
GROUP BY start, size
"""
