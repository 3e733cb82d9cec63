"""DuckDB reference queries for the dictionary reports."""

from firmroll.plans import common_sql as sql

_TAGGED = sql.with_labels(sql.STORED_TEXTS)
_MATCHES = f"""(
    SELECT ico, search_text, rule_pos, min_hits, term
    FROM {sql.STORED_TEXTS} JOIN {sql.SLOVAK_TERMS} ON contains(search_text, term))"""

KEYWORD_DRIFT = f"""
WITH fresh AS (
    SELECT ico, unnest(labels) AS label, true AS is_fresh FROM {_TAGGED}
    WHERE ico IN (SELECT ico FROM company_cache)),
cached AS (
    SELECT ico, unnest(labels) AS label, true AS is_cached FROM {sql.CLEAN_CACHE}
    WHERE ico IN (SELECT ico FROM {sql.STORED_COMPANIES}))
SELECT label, count(*) FILTER (is_fresh AND is_cached) AS n_kept,
    count(*) FILTER (is_cached IS NULL) AS n_gained, count(*) FILTER (is_fresh IS NULL) AS n_lost,
    n_kept / (n_kept + n_gained + n_lost) AS agreement
FROM fresh FULL JOIN cached USING (ico, label) GROUP BY label
"""

DICTIONARY_CHANGE_IMPACT = f"""
SELECT ico, live.labels AS old_keywords, draft.labels AS new_keywords,
    list_filter(draft.labels, lambda label: NOT list_contains(live.labels, label)) AS gained,
    list_filter(live.labels, lambda label: NOT list_contains(draft.labels, label)) AS lost,
    live.labels[1] IS DISTINCT FROM draft.labels[1] AS first_changed
FROM {_TAGGED} live JOIN {sql.with_labels(sql.STORED_TEXTS, sql.terms_for_country("sk_next"))} draft USING (ico)
WHERE live.labels <> draft.labels
"""

DICTIONARY_COVERAGE = f"""
SELECT coalesce(sector, '') AS sector, count(*) AS n_companies,
    count(*) FILTER (len(labels) > 0) AS n_tagged,
    count(*) FILTER (ico IN (SELECT ico FROM {_MATCHES})) - n_tagged AS n_below_threshold,
    n_companies - n_tagged - n_below_threshold AS n_without_term, n_tagged / n_companies AS coverage
FROM {_TAGGED} GROUP BY 1
"""

TERM_USAGE = f"""
SELECT rule_pos, term, keyword, count(ico) AS n_companies,
    count(*) FILTER (contains(' ' || search_text, ' ' || term)) AS n_word_start,
    count(*) FILTER (contains(' ' || search_text || ' ', ' ' || term || ' ')) AS n_whole_word,
    count(*) FILTER (hits = min_hits) AS n_decisive
FROM {sql.SLOVAK_TERMS} LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY ico, rule_pos) AS hits FROM {_MATCHES}
) USING (rule_pos, min_hits, term)
GROUP BY rule_pos, term, keyword
"""

TERM_CANDIDATES = f"""
WITH words AS MATERIALIZED (
    SELECT DISTINCT ico, labels, unnest(string_split(search_text, ' ')) AS word FROM {_TAGGED}),
uncovered AS (
    SELECT * FROM (SELECT word, count(*) AS n_word FROM words WHERE length(word) >= 4 GROUP BY word)
    ANTI JOIN {sql.SLOVAK_TERMS} ON contains(word, term)),
scored AS (
    SELECT label, word, count(*) AS n_both, n_word, n_both / (n_word + 10) AS score
    FROM (SELECT word, unnest(labels) AS label FROM words) JOIN uncovered USING (word)
    GROUP BY label, word, n_word HAVING n_both >= 3)
SELECT label, word,
    row_number() OVER (PARTITION BY label ORDER BY score DESC, n_both DESC, word)::INTEGER
        AS word_rank,
    n_both, n_word, score
FROM scored QUALIFY word_rank <= 20
"""

UNMATCHED_ACTIVITIES = f"""
SELECT activity,
    row_number() OVER (ORDER BY n_organizations DESC, activity)::INTEGER AS activity_rank,
    n_organizations, n_entries
FROM (
    SELECT activity, count(DISTINCT organization_id) AS n_organizations, count(*) AS n_entries
    FROM {sql.CURRENT_ACTIVITIES} GROUP BY activity)
ANTI JOIN {sql.SLOVAK_TERMS} ON contains(activity, term)
QUALIFY activity_rank <= 100
"""

CORE_TERMS = f"""
WITH RECURSIVE found AS MATERIALIZED (
    SELECT ico, list(DISTINCT term) AS terms FROM {_MATCHES} GROUP BY ico),
picks (pick_no, term, n_new, n_covered, picked) AS (
    SELECT 0, NULL::VARCHAR, 0::BIGINT, 0::BIGINT, []::VARCHAR[]
    UNION ALL (
        SELECT pick_no + 1, next, count(*), n_covered + count(*), list_append(picked, next)
        FROM (
            SELECT pick_no, n_covered, picked, unnest(terms) AS next
            FROM picks JOIN found ON NOT list_has_any(terms, picked) WHERE pick_no < 20)
        GROUP BY pick_no, n_covered, picked, next ORDER BY count(*) DESC, next LIMIT 1))
SELECT pick_no, term, n_new, n_covered FROM picks WHERE pick_no > 0
"""

_DERIVED_TERMS = f"""(
    SELECT code AS rule_pos, code::VARCHAR AS keyword, 2 AS min_hits, term
    FROM (
        SELECT DISTINCT id, main_activity_code_id AS code,
            unnest(string_split({sql.fold("description")}, ' ')) AS term
        FROM organizations JOIN activity_entries ON organization_id = id)
    WHERE code IS NOT NULL AND length(term) >= 5
    GROUP BY term, code
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY count(*) DESC, code) = 1
        AND count(*) >= 2)"""

LARGE_DICTIONARY_KEYWORDS = f"""
SELECT ico, labels AS keywords, top_hits FROM {sql.with_labels(sql.STORED_TEXTS, _DERIVED_TERMS)}
"""
