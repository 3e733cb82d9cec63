"""DuckDB reference queries for the streaming plans' results after all input is processed."""

from firmroll.plans import common_sql as sql

_NOT_IN_FEED = f"ico NOT IN (SELECT ico FROM {sql.ACCEPTED_FEED})"

STREAM_COMPANY_UPSERT = f"""
SELECT ico, {sql.ATTRIBUTES}, seq AS last_seq FROM {sql.DEDUPLICATED_FEED}
UNION ALL
SELECT ico, {sql.ATTRIBUTES}, NULL FROM {sql.STORED_COMPANIES} WHERE {_NOT_IN_FEED}
"""

STREAM_KEYWORD_CACHE = f"""
SELECT ico, email, phone, labels AS keywords, coalesce(created_at, {sql.RUN_TIME}) AS created_at,
    {sql.RUN_TIME} AS updated_at
FROM {sql.with_labels(sql.with_search_text(sql.DEDUPLICATED_FEED))} LEFT JOIN company_cache USING (ico)
UNION ALL
SELECT ico, email, phone, keywords, created_at, updated_at FROM company_cache WHERE {_NOT_IN_FEED}
"""

STREAM_COMPANY_PROFILES = f"""
SELECT ico, organization_id, {sql.TEXT_ATTRIBUTES} FROM {sql.companies()}
"""

STREAM_LOAD_PROGRESS = """
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, count(*) AS n_delivered,
    count(DISTINCT seq) FILTER (ico <> '' AND business_name <> '') AS n_accepted,
    count(DISTINCT seq) - n_accepted AS n_skipped, count(*) - count(DISTINCT seq) AS n_repeats
FROM company_feed WHERE sent_at IS NOT NULL GROUP BY hour_start
"""

STREAM_SEGMENT_TRENDS = """
SELECT to_timestamp((floor(epoch(sent_at) / 86400) - days_back) * 86400) AS window_start, label,
    count(DISTINCT ico) AS n_companies
FROM (SELECT *, unnest(keywords) AS label FROM company_feed), range(7) days (days_back)
WHERE sent_at IS NOT NULL AND ico <> '' AND label <> '' GROUP BY window_start, label
"""

STREAM_FILING_SESSIONS = """
WITH entries AS (
    SELECT *, epoch_us(updated_at) - epoch_us(lag(updated_at) OVER in_order) AS pause
    FROM activity_entries WHERE organization_id IS NOT NULL AND updated_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY organization_id ORDER BY updated_at)),
numbered AS (
    SELECT *, count(*) FILTER (pause > 30 * 60 * 1000000)
        OVER (PARTITION BY organization_id ORDER BY updated_at) AS filing
    FROM entries)
SELECT organization_id, min(updated_at) AS first_at, max(updated_at) AS last_at,
    count(*) AS n_entries, count(*) FILTER (effective_to IS NULL) AS n_current
FROM numbered GROUP BY organization_id, filing
"""

STREAM_RENAME_AND_MOVE = """
SELECT n.entry_id AS name_entry_id, a.entry_id AS address_entry_id, o.id AS organization_id, name,
    greatest(n.updated_at, a.updated_at) AS flagged_at
FROM organizations o
JOIN name_entries n ON n.organization_id = o.id AND n.effective_from > established_on
JOIN address_entries a ON a.organization_id = o.id AND a.effective_from > established_on
WHERE abs(epoch_us(n.updated_at) - epoch_us(a.updated_at)) <= 168::BIGINT * 3600 * 1000000
"""
