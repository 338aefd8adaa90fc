"""Brute-force DuckDB reference implementations of the queries that can be expressed in plain SQL."""

from quotehouse.llm.decontamination import UNSPACED

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_LETTERS_AND_DIGITS = r"'[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'"
_FOLDED = rf"regexp_replace(lower(nfc_normalize(coalesce(text, ''))), '({UNSPACED})', ' \1 ', 'g')"
_ANY_LETTERS_AND_DIGITS = r"'[\p{L}\p{M}\p{N}]+'"


def _words(table: str, key: str, text: str, pattern: str) -> str:
    """Build SQL that returns one row per word, with its 1-based position and the word count of its text."""
    return f"""
SELECT {key}, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place, len(words) AS n
FROM (SELECT {key}, regexp_extract_all({text}, {pattern}) AS words FROM {table})"""


def _word_ngrams_sql(words: str, key: str, size: int) -> str:
    """Build SQL that returns the ``size``-word n-gram at each position, truncated at the end of the text."""
    return f"""
SELECT {key}, place, n,
       string_agg(word, ' ')
           OVER (PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING) AS run
FROM ({words})"""


def _shingles_sql(
    table: str, key: str, pattern: str, size: int, text: str = _LOWERED
) -> str:
    ngrams_sql = _word_ngrams_sql(_words(table, key, text, pattern), key, size)
    return f"SELECT DISTINCT {key}, run FROM ({ngrams_sql}) WHERE place = 1 OR place + {size - 1} <= n"


REPEATED_PASSAGE_REMOVAL = f"""
WITH words AS ({_words("documents", "doc_id", "coalesce(text, '')", _WORD)}),
windows AS (SELECT doc_id, place, run FROM ({_word_ngrams_sql("FROM words", "doc_id", 13)}) WHERE place + 12 <= n),
earliest AS (SELECT run, min(doc_id) AS first_doc FROM windows GROUP BY run),
removed AS (
    SELECT DISTINCT doc_id, place + step AS place, true AS gone
    FROM windows JOIN earliest USING (run), range(13) AS steps(step) WHERE doc_id > first_doc
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

BENCHMARK_LEAKS = f"""
WITH held AS (
    {" UNION ".join(_shingles_sql("documents", "doc_id", _ANY_LETTERS_AND_DIGITS, size, _FOLDED) for size in range(1, 6))}
),
items AS ({_shingles_sql("benchmark", "item_id", _ANY_LETTERS_AND_DIGITS, 5, _FOLDED)}),
sizes AS (SELECT item_id, count(*) AS item_shingles FROM items GROUP BY item_id)
SELECT doc_id, item_id, count(*) AS shared_shingles, item_shingles, count(*) / item_shingles AS containment
FROM held JOIN items USING (run) JOIN sizes USING (item_id)
GROUP BY doc_id, item_id, item_shingles HAVING 2 * count(*) >= item_shingles
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE sets AS ({_shingles_sql("documents", "doc_id", _WORD, 2)}),
sizes AS (SELECT doc_id, count(run) AS n_shingles FROM documents LEFT JOIN sets USING (doc_id) GROUP BY doc_id),
overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM sets a JOIN sets b USING (run) GROUP BY one, other
),
links AS (
    SELECT one, other FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

BENCHMARK_SEARCH_RESULTS = f"""
WITH postings AS (
    SELECT doc_id, word, n, count(*) AS tf
    FROM ({_words("documents", "doc_id", _LOWERED, _LETTERS_AND_DIGITS)}) GROUP BY doc_id, word, n
),
corpus AS (SELECT count(DISTINCT doc_id) AS documents, CAST(sum(tf) AS BIGINT) AS terms FROM postings),
weights AS (
    SELECT word, CAST(floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1))) AS BIGINT) AS weight
    FROM postings, corpus GROUP BY word, documents
),
asked AS (SELECT DISTINCT item_id, word FROM ({_words("benchmark", "item_id", _LOWERED, _LETTERS_AND_DIGITS)})),
scores AS (
    SELECT item_id, doc_id,
           sum(weight * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * documents // terms)))) AS score
    FROM asked JOIN weights USING (word) JOIN postings USING (word), corpus GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
       doc_id, CAST(score AS BIGINT) AS score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
