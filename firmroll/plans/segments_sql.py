"""DuckDB reference queries for the segment reports."""

from firmroll.plans import common_sql as sql

_CACHE_ROW_COUNT = "(SELECT count(*) FROM company_cache)"

SEGMENT_SIZES = f"""
SELECT label, count(*) AS n_companies, count(*) FILTER (label = labels[1]) AS n_first,
    count(email) AS n_email, count(phone) AS n_phone, count(coalesce(email, phone)) AS n_reachable,
    count(*) / {_CACHE_ROW_COUNT} AS share
FROM (SELECT *, unnest(if(len(labels) = 0, [''], labels)) AS label FROM {sql.CLEAN_CACHE})
GROUP BY label
"""

SEGMENT_GEOGRAPHY = f"""
WITH placed AS MATERIALIZED (
    SELECT labels, {sql.fold("district")} AS district, {sql.fold("municipality")} AS municipality
    FROM {sql.TAGGED_COMPANIES}),
areas AS (
    SELECT *, count(*) OVER (PARTITION BY area_level, district, municipality) AS n_area FROM (
        SELECT 'municipality' AS area_level, district, municipality, labels FROM placed
        UNION ALL SELECT 'district', district, '', labels FROM placed
        UNION ALL SELECT 'all', '', '', labels FROM placed)),
counts AS (
    SELECT area_level, district, municipality, label, count(*) AS n_companies, n_area
    FROM (SELECT *, unnest(labels) AS label FROM areas) GROUP BY ALL)
SELECT here.*, (here.n_companies / here.n_area) / (overall.n_companies / overall.n_area)
    AS concentration
FROM counts here JOIN counts overall ON overall.label = here.label AND overall.area_level = 'all'
"""

SEGMENT_COOCCURRENCE = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY label) AS n
    FROM (SELECT ico, unnest(labels) AS label FROM {sql.CLEAN_CACHE}))
SELECT a.label AS label_a, b.label AS label_b, count(*) AS n_both,
    n_both / (a.n + b.n - n_both) AS jaccard, n_both * {_CACHE_ROW_COUNT} / (a.n * b.n) AS lift
FROM held a JOIN held b ON a.ico = b.ico AND a.label < b.label
GROUP BY a.label, b.label, a.n, b.n
"""

SECTOR_TOP_SEGMENTS = f"""
SELECT sector, label,
    row_number() OVER (PARTITION BY sector ORDER BY n_companies DESC, n_first DESC, label)::INTEGER
        AS label_rank,
    n_companies, n_first, n_companies / n_sector AS share
FROM (
    SELECT sector, label, n_sector, count(*) AS n_companies,
        count(*) FILTER (label = labels[1]) AS n_first
    FROM (
        SELECT *, unnest(labels) AS label FROM (
            SELECT sector, labels, count(*) OVER (PARTITION BY sector) AS n_sector
            FROM {sql.TAGGED_COMPANIES} WHERE sector <> ''))
    GROUP BY ALL)
QUALIFY label_rank <= 3
"""

SEGMENT_CONTACT_EXPORT = f"""
SELECT label, ico, list_position(labels, label) AS label_rank, business_name, address, email, phone
FROM {sql.STORED_COMPANIES}
JOIN (SELECT *, unnest(labels) AS label FROM {sql.CLEAN_CACHE}) USING (ico)
WHERE email IS NOT NULL OR phone IS NOT NULL
"""
