"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

EXACT_DEDUP = r"""
WITH plain AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM plain
WINDOW same AS (PARTITION BY text)
"""


def _extract_words_sql(pattern: str) -> str:
    letters = "abcdefghijklmnopqrstuvwxyz"
    lowercase_expr = f"translate(coalesce(text, ''), '{letters.upper()}', '{letters}')"
    return f"regexp_extract_all({lowercase_expr}, '{pattern}')"


_BETWEEN_SPACES = _extract_words_sql(r"[^\x20\x09-\x0D]+")
_ALPHANUMERIC = _extract_words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

JACCARD_JOIN = f"""
WITH RECURSIVE words AS (SELECT doc_id, {_BETWEEN_SPACES} AS w FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, CASE WHEN len(w) = 0 THEN 1 ELSE greatest(len(w) - 1, 2) END),
        lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2])
    )) AS shingles
    FROM words
),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id
FROM sets JOIN reach USING (doc_id)
GROUP BY doc_id
"""

DECONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC} AS w FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC} AS w FROM benchmark),
windows AS (
    SELECT item_id, w[i:i + 9] AS phrase
    FROM items, unnest(range(1, greatest(len(w) - 8, 2))) AS starts(i)
    WHERE len(w) > 0
),
runs AS (
    SELECT doc_id, unnest(range(1, len(w) + 1)) AS i,
           unnest(list_transform(range(1, len(w) + 1), lambda k: w[k:k + 9])) AS following
    FROM docs
),
hits AS (
    SELECT doc_id, item_id, unnest(range(i, i + len(phrase))) AS word
    FROM runs JOIN windows ON runs.following[1] = phrase[1]
    WHERE runs.following[1:len(phrase)] = phrase
)
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
           AS items_sha256,
       count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""
