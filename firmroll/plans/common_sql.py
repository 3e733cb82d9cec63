"""DuckDB SQL fragments shared by the reference queries.

The queries favour simplicity, using nested loops and correlated subqueries, and are intended for
validating plan results on small datasets. Text normalization matches Spark's for Latin script.
"""

# Regex character class fragments for whitespace and word-separating punctuation.
WHITE_SPACE = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
PUNCTUATION = r"""''"()/,.;:+!?\[\]{}|\\\-"""

RUN_TIME = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
TEXT_ATTRIBUTES = "business_name, business_activity, sector, address"
ATTRIBUTES = f"{TEXT_ATTRIBUTES}, latitude, longitude"
COMPANY_FIELDS = "[business_name, business_activity, sector]"


def fold(text: str) -> str:
    lowered = f"replace(lower(strip_accents(coalesce({text}, ''))), '&', ' and ')"
    return f"trim(regexp_replace({lowered}, '[{PUNCTUATION}{WHITE_SPACE}]+', ' ', 'g'), ' ')"


def slug(text: str) -> str:
    return f"replace({fold(text)}, ' ', '_')"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def distinct_values(values: str) -> str:
    """Build SQL that removes nulls, empty strings and duplicates from a list, preserving order."""
    deduplicated = (
        "list_filter(whole, lambda v, i: v <> '' AND list_position(whole, v) = i)"
    )
    return f"list_transform([coalesce({values}, [])], lambda whole: {deduplicated})[1]"


def search_fields(fields: str) -> str:
    return distinct_values(f"list_transform({fields}, lambda field: {fold('field')})")


def with_search_text(rows: str, fields: str = COMPANY_FIELDS) -> str:
    text = f"coalesce(array_to_string({search_fields(fields)}, ' '), '')"
    return f"(SELECT *, {text} AS search_text FROM {rows})"


STORED_COMPANIES = (
    "(SELECT * FROM companies_a WHERE row_type = 'company' AND ico IS NOT NULL)"
)
STORED_TEXTS = with_search_text(STORED_COMPANIES)

RULES = f"""(
    WITH files AS (SELECT country_code, TRY_CAST(body AS JSON) AS doc FROM keyword_dictionaries),
    lists AS (
        SELECT country_code,
            CASE json_type(doc) WHEN 'ARRAY' THEN json_extract(doc, '$[*]')
                ELSE json_extract(doc, '$.rules[*]') END AS rules
        FROM files),
    raw AS (
        SELECT country_code, unnest(range(len(rules))) AS rule_pos, unnest(rules) AS rule
        FROM lists),
    typed AS (
        SELECT country_code, rule_pos, json_extract_string(rule, '$.keyword') AS keyword,
            json_type(rule, '$.minHits') AS hits_type,
            json_extract_string(rule, '$.minHits') AS hits,
            list_transform(json_extract(rule, '$.terms[*]'), lambda term: CASE
                WHEN json_type(term) = 'VARCHAR' OR term::VARCHAR = 'true'
                    OR TRY_CAST(term::VARCHAR AS DOUBLE) <> 0
                THEN json_extract_string(term, '$') END) AS texts
        FROM raw WHERE json_type(rule, '$.keyword') NOT IN ('ARRAY', 'OBJECT')),
    cleaned AS (
        SELECT country_code, rule_pos::INTEGER AS rule_pos, {slug("keyword")} AS keyword,
            {search_fields("texts")} AS terms,
            CASE WHEN hits_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    OR regexp_full_match(hits, ' *[+-]?[0-9]+ *')
                THEN least(greatest(trunc(hits::DOUBLE), 1), 2147483647) ELSE 1
            END::INTEGER AS min_hits
        FROM typed)
    SELECT * FROM cleaned WHERE keyword <> '' AND len(terms) > 0)"""


def terms_for_country(country: str) -> str:
    return f"""(
        SELECT rule_pos, keyword, min_hits, unnest(terms) AS term
        FROM {RULES} WHERE country_code = '{country}')"""


SLOVAK_TERMS = terms_for_country("sk")


def with_labels(texts: str, terms: str = SLOVAK_TERMS, limit: int = 30) -> str:
    """Build SQL that adds ``labels`` and the top label's ``top_hits`` based on ``search_text``."""
    return f"""(
        WITH texts AS MATERIALIZED (SELECT * FROM {texts}),
        scores AS (
            SELECT search_text, rule_pos, keyword, count(*) AS hits
            FROM (SELECT DISTINCT search_text FROM texts)
            JOIN {terms} ON contains(search_text, term)
            GROUP BY search_text, rule_pos, keyword, min_hits HAVING count(*) >= min_hits),
        ranked AS (
            SELECT search_text, list(keyword ORDER BY hits DESC, rule_pos) AS ranking,
                max(hits) AS hits
            FROM scores GROUP BY search_text)
        SELECT texts.*, {distinct_values("ranking")}[1:{limit}] AS labels,
            coalesce(hits, 0)::INTEGER AS top_hits
        FROM texts LEFT JOIN ranked USING (search_text))"""


ADDRESS_LINE = """coalesce(formatted_address, concat_ws(', ',
    nullif(trim(concat(street, ' ',
        trim(concat(reg_number, '/', building_number), '/')), ' '), ''),
    nullif(trim(concat(postal_code, ' ', municipality), ' '), ''),
    nullif(district, ''), nullif(country, '')))"""

IS_ACTIVE = (
    "terminated_on IS NULL AND deleted_at IS NULL AND source_register IS NOT NULL"
)
IS_CURRENT = "effective_to IS NULL"


def latest_entries(table: str, entry_filter: str = IS_CURRENT) -> str:
    """Build SQL that selects each organization's latest entry matching ``entry_filter``."""
    return f"""(
        SELECT * FROM {table} WHERE organization_id IS NOT NULL AND {entry_filter}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY organization_id
            ORDER BY effective_from DESC NULLS FIRST, entry_id DESC))"""


def named_organizations(
    org_filter: str = IS_ACTIVE, entry_filter: str = IS_CURRENT
) -> str:
    return f"""(
        SELECT o.id AS organization_id, named.name AS business_name,
            (SELECT string_agg(description, '; ' ORDER BY description) FROM activity_entries
                WHERE organization_id = o.id AND {entry_filter}) AS business_activity,
            (SELECT c.name FROM activity_codes c WHERE c.id = o.main_activity_code_id) AS sector,
            CASE WHEN seat.entry_id IS NOT NULL THEN {ADDRESS_LINE} END AS address,
            NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude, municipality, district
        FROM (SELECT * FROM organizations WHERE {org_filter}) o
        JOIN {latest_entries("name_entries", entry_filter)} named ON named.organization_id = o.id
        LEFT JOIN {latest_entries("address_entries", entry_filter)} seat ON seat.organization_id = o.id
        WHERE named.name <> '')"""


def profiles(org_filter: str = IS_ACTIVE, entry_filter: str = IS_CURRENT) -> str:
    return f"""(
        SELECT *, lpad(ipo::VARCHAR, 8, '0') AS ico
        FROM (SELECT organization_id, ipo FROM identifier_entries WHERE {entry_filter})
        JOIN {named_organizations(org_filter, entry_filter)} USING (organization_id)
        WHERE ipo IS NOT NULL)"""


def companies(org_filter: str = IS_ACTIVE, entry_filter: str = IS_CURRENT) -> str:
    return f"""(
        SELECT * FROM {profiles(org_filter, entry_filter)}
        QUALIFY row_number() OVER (PARTITION BY ico ORDER BY organization_id DESC) = 1)"""


TAGGED_COMPANIES = with_labels(with_search_text(companies()))

ACCEPTED_FEED = "(SELECT * FROM company_feed WHERE ico <> '' AND business_name <> '')"
LATEST_PER_ICO = "QUALIFY row_number() OVER (PARTITION BY ico ORDER BY seq DESC) = 1"
DEDUPLICATED_FEED = f"(SELECT * FROM {ACCEPTED_FEED} {LATEST_PER_ICO})"

CURRENT_ACTIVITIES = f"""(
    SELECT organization_id, {fold("description")} AS activity FROM activity_entries
    WHERE effective_to IS NULL AND organization_id IS NOT NULL AND activity <> '')"""

CLEAN_CACHE = f"""(
    SELECT ico, {distinct_values("keywords")} AS labels,
        CASE WHEN contains(email, '@') THEN lower({trim_whitespace("email")}) END AS email,
        CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 9
            THEN regexp_replace(phone, '[^0-9]', '', 'g') END AS phone
    FROM company_cache)"""
