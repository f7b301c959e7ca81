"""DuckDB reference SQL defining the expected results of some corpus queries. Not built to scale."""

_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words_sql(text_expr: str, pattern: str) -> str:
    return f"regexp_extract_all(coalesce({text_expr}, ''), '{pattern}') AS words"


def _ngrams_sql(width: str) -> str:
    """Return SQL that lists all n-grams of ``width`` words as space-separated strings."""
    starts = f"range(1, len(words) - {width} + 2)"
    return f"[array_to_string(words[i:i + {width} - 1], ' ') FOR i IN {starts}]"


PASSAGE_DEDUPLICATION = f"""
WITH texts AS (SELECT doc_id, {_words_sql("text", _NON_WHITESPACE_PATTERN)} FROM documents),
windows AS (
    SELECT doc_id, generate_subscripts(passages, 1) AS start, unnest(passages) AS passage
    FROM (SELECT doc_id, {_ngrams_sql("35")} AS passages FROM texts)
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1)
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)"""

SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, if(words = [], [], list_distinct({_ngrams_sql("least(len(words), 5)")})) AS shingles
    FROM (SELECT doc_id, {_words_sql(_LOWERCASE_TEXT, _NON_WHITESPACE_PATTERN)} FROM documents)
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS other_id FROM sets
    UNION
    SELECT r.doc_id, l.other_id FROM reachable r JOIN links l ON r.other_id = l.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    count(*) OVER (PARTITION BY component_id) AS component_size, doc_id = component_id AS is_leader
FROM sets JOIN (SELECT doc_id, min(other_id) AS component_id FROM reachable GROUP BY doc_id)
    USING (doc_id)"""

BENCHMARK_HITS = f"""
WITH texts AS (SELECT doc_id, {_words_sql(_LOWERCASE_TEXT, _ALPHANUMERIC_PATTERN)} FROM documents),
patterns AS (
    SELECT item_id, width, unnest({_ngrams_sql("width")}) AS passage
    FROM (
        SELECT item_id, {_words_sql(_LOWERCASE_TEXT, _ALPHANUMERIC_PATTERN)}, least(len(words), 10) AS width
        FROM benchmark
    )
    WHERE width > 0
),
windows AS (
    SELECT doc_id, generate_subscripts(passages, 1) AS start, unnest(passages) AS passage
    FROM (
        SELECT doc_id, {_ngrams_sql("width")} AS passages
        FROM texts, (SELECT DISTINCT width FROM patterns)
    )
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM windows JOIN patterns USING (passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id"""
