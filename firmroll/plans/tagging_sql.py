"""DuckDB reference queries for the tagging plans."""

from firmroll.plans import common_sql as sql

COMPANY_KEYWORDS = f"""
SELECT ico, organization_id, {sql.TEXT_ATTRIBUTES}, labels AS keywords FROM {sql.TAGGED_COMPANIES}
"""

DICTIONARY_RULES = f"SELECT * FROM {sql.RULES}"

FOLDED_NAMES = f"""
SELECT entry_id, {sql.fold("name")} AS folded, {sql.slug("name")} AS slug FROM name_entries
"""

SEARCH_TEXTS = f"""
SELECT ico, search_text, len({sql.search_fields(sql.COMPANY_FIELDS)})::INTEGER AS n_fields
FROM {sql.STORED_TEXTS}
"""

TERM_MATCHES = f"""
SELECT ico, rule_pos, term, keyword, instr(search_text, term)::INTEGER AS first_at
FROM {sql.STORED_TEXTS} JOIN {sql.SLOVAK_TERMS} ON contains(search_text, term)
"""

RULE_SCORES = f"""
SELECT *, CASE WHEN passed THEN
    row_number() OVER (PARTITION BY ico, passed ORDER BY hits DESC, rule_pos)::INTEGER
    END AS rule_rank
FROM (
    SELECT ico, rule_pos, keyword, count(*)::INTEGER AS hits, min_hits, hits >= min_hits AS passed
    FROM {sql.STORED_TEXTS} JOIN {sql.SLOVAK_TERMS} ON contains(search_text, term)
    GROUP BY ico, rule_pos, keyword, min_hits)
"""


def _clean_list(list_expr: str, item_expr: str) -> str:
    return sql.distinct_values(f"list_transform({list_expr}, lambda item: {item_expr})")


CLEAN_KEYWORD_LISTS = f"""
SELECT profile_id,
    {_clean_list("p.targets", sql.trim_whitespace("item"))} AS targets,
    {_clean_list("p.keywords", sql.trim_whitespace("item"))} AS keywords,
    {_clean_list("p.keywords", sql.slug("item"))} AS labels
FROM client_profiles p
"""

DOCUMENT_KEYWORDS = f"""
SELECT doc_id, labels[1:30] AS keywords, labels[1:1] AS keywords_min, labels AS keywords_max
FROM {sql.with_labels(sql.with_search_text("documents", "[text]"), sql.terms_for_country("en"), limit=100)}
"""

_BOTH_SLOTS = """(
    SELECT 'A' AS slot, * FROM companies_a UNION ALL SELECT 'B' AS slot, * FROM companies_b)"""

KEYWORD_BACKFILL = f"""
SELECT slot, ico, business_name, labels AS keywords, updated_at
FROM {sql.with_labels(sql.with_search_text(_BOTH_SLOTS))} WHERE row_type = 'company' AND ico IS NOT NULL
"""

_CLIENT_FIELDS = "list_concat([company_name, website, city], targets, keywords)"

CLIENT_PROFILE_KEYWORDS = f"""
WITH terms AS (SELECT * EXCLUDE (terms), unnest(terms) AS term FROM {sql.RULES}),
clients AS (
    SELECT profile_id, coalesce(lower({sql.trim_whitespace("country_code")}), 'sk') AS dictionary,
        search_text
    FROM {sql.with_search_text("client_profiles", _CLIENT_FIELDS)}),
scores AS (
    SELECT profile_id, rule_pos, keyword, count(*) AS hits
    FROM clients JOIN terms ON country_code = dictionary AND contains(search_text, term)
    GROUP BY profile_id, rule_pos, keyword, min_hits HAVING hits >= min_hits),
ranked AS (
    SELECT profile_id, list(keyword ORDER BY hits DESC, rule_pos) AS ranking
    FROM scores GROUP BY profile_id)
SELECT profile_id, dictionary, CASE WHEN dictionary IN (SELECT country_code FROM terms)
    THEN {sql.distinct_values("ranking")}[1:30] END AS labels
FROM clients LEFT JOIN ranked USING (profile_id)
"""
