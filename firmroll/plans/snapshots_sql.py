"""DuckDB reference queries for the snapshot plans. New batch IDs are random, so are omitted."""

from firmroll.plans import common_sql as sql

LIVE_SLOT = "(SELECT if(is_active, 'A', 'B') FROM companies_a WHERE row_type = 'meta')"

REFRESHED_COMPANIES = f"""
SELECT ico, {sql.ATTRIBUTES}, labels AS keywords, email, phone,
    coalesce(created_at, {sql.RUN_TIME}) AS created_at, {sql.RUN_TIME} AS updated_at,
    if({LIVE_SLOT} = 'A', 'B', 'A') AS slot, (SELECT count(*) FROM {sql.profiles()}) AS row_count
FROM {sql.TAGGED_COMPANIES} LEFT JOIN company_cache USING (ico)
"""

FIRST_LOAD_STATES = f"""
WITH times AS (SELECT TIMESTAMPTZ '2025-06-30 00:00:00+00' AS setup, {sql.RUN_TIME} AS run),
loaded AS (
    SELECT (SELECT count(*) FROM {sql.profiles()}) AS n_rows, count(*) AS n,
        coalesce(sum(len(labels)), 0)::BIGINT AS n_labels
    FROM {sql.TAGGED_COMPANIES})
SELECT states.* FROM times, loaded, (VALUES
    ('setup', 'A', true, setup, setup, 0, 0, 0, 0),
    ('setup', 'B', false, setup, setup, 0, 0, 0, 0),
    ('loaded', 'A', false, setup, run, 0, 0, n, n_labels),
    ('loaded', 'B', true, run, run, n_rows, n, n, n_labels)
) states (phase, slot, is_active, loaded_at, updated_at, row_count, stored_companies, cache_rows,
    cached_labels)
"""

STANDBY_LOAD = f"""
SELECT ico, 'company' AS row_type, {sql.ATTRIBUTES}, labels AS keywords,
    (SELECT count(*) FROM {sql.ACCEPTED_FEED}) AS row_count,
    (SELECT count(DISTINCT ico) FROM {sql.ACCEPTED_FEED}) AS company_count
FROM {sql.with_labels(sql.with_search_text(sql.DEDUPLICATED_FEED))}
"""

CACHE_SYNC = f"""
SELECT ico, email, phone, coalesce(staged.keywords, []) AS keywords,
    coalesce(created_at, {sql.RUN_TIME}) AS created_at, {sql.RUN_TIME} AS updated_at
FROM (SELECT * FROM company_feed WHERE ico <> '' {sql.LATEST_PER_ICO}) staged
LEFT JOIN company_cache USING (ico)
"""

COMPANY_UPSERT = f"""
SELECT ico, {sql.ATTRIBUTES}, {sql.RUN_TIME} AS updated_at FROM {sql.DEDUPLICATED_FEED}
UNION ALL
SELECT ico, {sql.ATTRIBUTES}, updated_at FROM {sql.STORED_COMPANIES}
WHERE ico NOT IN (SELECT ico FROM {sql.ACCEPTED_FEED})
"""

LIVE_SNAPSHOT_READ = f"""
WITH live AS (
    SELECT * FROM (
        SELECT 'A' AS slot, * FROM companies_a UNION ALL SELECT 'B' AS slot, * FROM companies_b)
    WHERE slot = {LIVE_SLOT})
SELECT ico, {sql.ATTRIBUTES}, email, phone, keywords, slot,
    (SELECT batch_id FROM live WHERE row_type = 'meta') AS batch_id,
    (SELECT loaded_at FROM live WHERE row_type = 'meta') AS loaded_at
FROM live LEFT JOIN company_cache USING (ico) WHERE row_type = 'company' AND ico IS NOT NULL
"""

_SECOND_RUN = "TIMESTAMPTZ '2025-07-02 00:00:00+00'"
_THIRD_RUN = "TIMESTAMPTZ '2025-07-03 00:00:00+00'"

SNAPSHOT_REFRESH_RESTART = f"""
WITH refreshed AS MATERIALIZED (
    SELECT ico, business_name, email, phone, labels, coalesce(created_at, {_SECOND_RUN}) AS created
    FROM {sql.TAGGED_COMPANIES} LEFT JOIN company_cache USING (ico))
SELECT 1 AS attempt, ico, slot, business_name, c.email, c.phone, c.keywords, created_at, updated_at
FROM ({LIVE_SNAPSHOT_READ}) LEFT JOIN company_cache c USING (ico)
UNION ALL
SELECT 2, ico, if({LIVE_SLOT} = 'A', 'B', 'A'), business_name, email, phone, labels, created,
    {_SECOND_RUN}
FROM refreshed
UNION ALL
SELECT 3, ico, {LIVE_SLOT}, business_name, email, phone, labels, created, {_THIRD_RUN}
FROM refreshed
"""

_BASE_TIME = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
_IN_BASE = f"coalesce(updated_at < {_BASE_TIME}, true)"

SNAPSHOT_INCREMENTAL_REFRESH = f"""
WITH base AS (
    SELECT ico, ({sql.TEXT_ATTRIBUTES}) AS attributes
    FROM {sql.companies(f"{sql.IS_ACTIVE} AND {_IN_BASE}", f"{sql.IS_CURRENT} AND {_IN_BASE}")})
SELECT ico, {sql.TEXT_ATTRIBUTES}, labels AS keywords,
    CASE WHEN attributes IS NOT DISTINCT FROM ({sql.TEXT_ATTRIBUTES})
        THEN {_BASE_TIME} ELSE {sql.RUN_TIME} END AS changed_at
FROM {sql.TAGGED_COMPANIES} LEFT JOIN base USING (ico)
"""

LIVE_SEGMENT_REPORT = f"""
WITH states AS (
    SELECT 'before' AS phase, slot, ico, {sql.TEXT_ATTRIBUTES}, email, phone, keywords
    FROM ({LIVE_SNAPSHOT_READ})
    UNION ALL
    SELECT 'after', slot, ico, {sql.TEXT_ATTRIBUTES}, email, phone, keywords
    FROM ({REFRESHED_COMPANIES})),
served AS MATERIALIZED (
    SELECT *, {sql.distinct_values("keywords")} AS labels FROM {sql.with_search_text("states")}),
terms AS MATERIALIZED (SELECT DISTINCT keyword, term FROM {sql.SLOVAK_TERMS}),
hits AS MATERIALIZED (SELECT * FROM served JOIN terms ON contains(search_text, term)),
held AS (SELECT *, unnest(labels) AS label FROM served),
listed AS (
    SELECT phase, label FROM held
    UNION SELECT phase, keyword FROM terms, unnest(['before', 'after']) phases (phase))
SELECT phase, label, if((phase = 'before') = ({LIVE_SLOT} = 'A'), 'A', 'B') AS slot,
    count(ico) AS n_companies, count(*) FILTER (label = labels[1]) AS n_first,
    count(*) FILTER (contains(email, '@') OR length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 9)
        AS n_reachable,
    (SELECT count(DISTINCT ico) FROM hits WHERE phase = listed.phase AND keyword = listed.label)
        AS n_matched,
    (SELECT count(*) FROM terms WHERE keyword = listed.label
        AND term NOT IN (SELECT term FROM hits WHERE phase = listed.phase)) AS n_unused_terms
FROM listed LEFT JOIN held USING (phase, label) GROUP BY listed.phase, listed.label
"""


def _copy_line(*exprs: str) -> str:
    def escape_field(expr: str) -> str:
        for char_code, escape in {92: r"\\", 9: r"\t", 10: r"\n", 13: r"\r"}.items():
            expr = f"replace({expr}, chr({char_code}), '{escape}')"
        return rf"coalesce({expr}, '\N')"

    return f"concat_ws(chr(9), {', '.join(map(escape_field, exprs))})"


_LABEL_ARRAY = (
    """'{' || coalesce(array_to_string(['"' || l || '"' FOR l IN labels], ','), '')"""
)
_COMPANY_LINE = _copy_line(
    "'company'", "ico", *sql.TEXT_ATTRIBUTES.split(", "), "NULL", "NULL"
)
_STAGE_LINE = _copy_line("ico", _LABEL_ARRAY + " || '}'")

BULK_LOAD_PACKAGE = f"""
SELECT ico, {_COMPANY_LINE} AS company_line, {_STAGE_LINE} AS stage_line
FROM {sql.TAGGED_COMPANIES}
"""
