"""DuckDB reference queries for the corpus job outputs that can be expressed in SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_SPLIT_WORDS_SQL = f"""(
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD_PATTERN}) AS words
    FROM documents)"""


def _build_windows_sql(length: int) -> str:
    phrase = f"array_to_string(words[n:n + {length - 1}], ' ')"
    return f"""(
        SELECT doc_id, unnest(starts) AS start, unnest([{phrase} FOR n IN starts]) AS phrase
        FROM (SELECT *, generate_series(1, len(words) - {length - 1}) AS starts FROM {_SPLIT_WORDS_SQL}))"""


REPEATED_PASSAGES = f"""
WITH repeats AS (
    SELECT * FROM {_build_windows_sql(50)} QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM {_SPLIT_WORDS_SQL})
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + 50)) AS place FROM repeats)
    USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM {_SPLIT_WORDS_SQL} LEFT JOIN kept USING (doc_id)
"""

# Excludes the label model's prediction.
QUALITY_COUNTS = f"""
WITH repeats AS (
    SELECT * FROM {_build_windows_sql(8)} QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(start, start + 8)) FROM repeats),
texts AS (
    SELECT *, [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] lines
    FROM {_SPLIT_WORDS_SQL})
SELECT doc_id, len(words) AS n_words,
    length(coalesce(array_to_string(words, ''), '')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    (SELECT count(*) FROM covered WHERE doc_id = texts.doc_id) AS n_repeat_words
FROM texts
"""
