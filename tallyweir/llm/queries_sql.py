"""Straightforward DuckDB SQL reference implementations of the exact deduplication queries."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _reachability_cte(nodes: str) -> str:
    """Build a recursive CTE pairing each ``id`` in ``nodes`` with all nodes ``reached`` via ``links(a, b)``."""
    return f"""reachable(id, reached) AS (
    SELECT id, id FROM {nodes}
    UNION SELECT id, b FROM reachable JOIN links ON a = reached)"""


NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{_WORD_PATTERN}') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ')
                                    FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
    FROM split WHERE len(w) > 0),
sizes AS (
    SELECT doc_id AS id, count(shingle) AS n
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY a, b),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON a = x.id JOIN sizes y ON b = y.id
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)),
{_reachability_cte("sizes")}
SELECT id AS doc_id, n AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reachable USING (id) GROUP BY id, n
"""

WORDS_LEFT_AFTER_REPEATS = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, '{_WORD_PATTERN}') AS w FROM documents),
places AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i,
           unnest([array_to_string(w[i:i + 49], ' ') FOR i IN range(1, len(w) - 48)]) AS passage
    FROM split),
judged AS (
    SELECT doc_id, word, i,
           passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM places),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 49 PRECEDING) AS goes
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x != 0]) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON x.label = y.label AND len(x.v) = len(y.v)
    WHERE a != b AND list_cosine_similarity(x.v, y.v) >= 0.93),
{_reachability_cte("(SELECT vec_id AS id FROM embeddings)")}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links,
       min(reached) AS component_id, component_id = id AS kept
FROM reachable GROUP BY id
"""
