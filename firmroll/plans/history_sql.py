"""DuckDB reference queries for the history plans, including exact baselines for the estimates."""

from firmroll.plans import common_sql as sql

_HAS_OWNER_AND_START = "organization_id IS NOT NULL AND effective_from IS NOT NULL"
_HAS_VALID_INTERVAL = (
    f"{_HAS_OWNER_AND_START} AND coalesce(effective_to >= effective_from, true)"
)
_HISTORY_WINDOW = "PARTITION BY organization_id ORDER BY effective_from, entry_id"

COMPANY_TIMELINE = f"""
WITH entries AS (
    SELECT 'name' AS kind, organization_id, entry_id, effective_from, effective_to, name AS value
    FROM name_entries WHERE {_HAS_VALID_INTERVAL}
    UNION ALL
    SELECT 'address', organization_id, entry_id, effective_from, effective_to, {sql.ADDRESS_LINE}
    FROM address_entries WHERE {_HAS_VALID_INTERVAL}),
days AS (
    SELECT organization_id, effective_from AS day FROM entries
    UNION SELECT organization_id, effective_to + 1 FROM entries WHERE effective_to IS NOT NULL),
states AS (
    SELECT days.organization_id, day,
        last(value ORDER BY effective_from, entry_id) FILTER (kind = 'name') AS name,
        last(value ORDER BY effective_from, entry_id) FILTER (kind = 'address') AS address
    FROM days LEFT JOIN entries ON entries.organization_id = days.organization_id
        AND day BETWEEN effective_from AND coalesce(effective_to, day)
    GROUP BY days.organization_id, day),
changes AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY organization_id ORDER BY day)
    QUALIFY name IS DISTINCT FROM lag(name) OVER w OR address IS DISTINCT FROM lag(address) OVER w)
SELECT organization_id, day AS valid_from,
    lead(day) OVER (PARTITION BY organization_id ORDER BY day) - 1 AS valid_to, name, address
FROM changes QUALIFY name IS NOT NULL OR address IS NOT NULL
"""

HISTORY_GAPS_AND_OVERLAPS = " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS kind, entry_id, organization_id,
        CASE WHEN covered_to < effective_from THEN 'gap' ELSE 'overlap' END AS problem, covered_to,
        CASE WHEN covered_to < effective_from THEN (effective_from - covered_to - 1)::INTEGER END
            AS gap_days
    FROM (
        SELECT *, count(*) OVER earlier AS n_earlier,
            CASE WHEN count(effective_to) OVER earlier = count(*) OVER earlier
                THEN max(effective_to) OVER earlier END AS covered_to
        FROM {kind}_entries WHERE {_HAS_VALID_INTERVAL}
        WINDOW earlier AS ({_HISTORY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    WHERE n_earlier > 0 AND covered_to + 1 IS DISTINCT FROM effective_from"""
    for kind in ("name", "address")
)

ACTIVITY_PERIODS = f"""
WITH entries AS (
    SELECT *, {sql.fold("description")} AS activity FROM activity_entries
    WHERE {_HAS_VALID_INTERVAL} AND activity <> ''),
starts AS (
    SELECT DISTINCT organization_id, activity, effective_from AS valid_from FROM entries e
    WHERE NOT EXISTS (
        SELECT 1 FROM entries earlier
        WHERE earlier.organization_id = e.organization_id AND earlier.activity = e.activity
            AND earlier.effective_from < e.effective_from
            AND coalesce(earlier.effective_to + 1 >= e.effective_from, true)))
SELECT e.organization_id, e.activity, valid_from,
    CASE WHEN count(effective_to) = count(*) THEN max(effective_to) END AS valid_to,
    count(*) AS n_entries
FROM entries e ASOF JOIN starts s
    ON s.organization_id = e.organization_id AND s.activity = e.activity
    AND e.effective_from >= s.valid_from
GROUP BY e.organization_id, e.activity, valid_from
"""

NAME_CHANGES = f"""
WITH names AS (
    SELECT *, {sql.fold("name")} AS folded FROM name_entries WHERE {_HAS_OWNER_AND_START} AND folded <> ''),
steps AS (
    SELECT *, lag(name) OVER earlier AS old_name, lag(folded) OVER earlier AS old_folded,
        list(folded) OVER earlier AS former
    FROM names WINDOW earlier AS ({_HISTORY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT organization_id, row_number() OVER ({_HISTORY_WINDOW})::INTEGER AS change_no,
    effective_from AS changed_on, old_name, name AS new_name,
    list_contains(former, folded) AS reverted
FROM steps WHERE folded <> old_folded
"""

RELOCATION_FLOWS = f"""
WITH seats AS (
    SELECT *, {sql.fold("district")} AS to_district FROM address_entries
    WHERE {_HAS_OWNER_AND_START} AND to_district <> ''),
flows AS (
    SELECT year(effective_from)::INTEGER AS move_year, from_district, to_district,
        count(*) AS n_moves, count(DISTINCT organization_id) AS n_organizations
    FROM (SELECT *, lag(to_district) OVER ({_HISTORY_WINDOW}) AS from_district FROM seats)
    WHERE from_district <> to_district GROUP BY ALL)
SELECT there.*, there.n_moves - coalesce(back.n_moves, 0) AS net_moves
FROM flows there LEFT JOIN flows back ON back.move_year = there.move_year
    AND back.from_district = there.to_district AND back.to_district = there.from_district
"""

SECTOR_DEMOGRAPHY = """
SELECT coalesce(name, '') AS sector, calendar_year::INTEGER AS calendar_year,
    count(*) FILTER (year(established_on) = calendar_year) AS n_founded,
    count(*) FILTER (year(terminated_on) = calendar_year) AS n_closed,
    count(*) FILTER (year(established_on) <= calendar_year)
        - count(*) FILTER (year(terminated_on) <= calendar_year) AS n_living
FROM organizations LEFT JOIN activity_codes ON activity_codes.id = main_activity_code_id,
    generate_series(1993, 2025) years (calendar_year)
WHERE deleted_at IS NULL AND source_register IS NOT NULL AND established_on IS NOT NULL
    AND coalesce(terminated_on >= established_on, true)
GROUP BY 1, 2
"""

EXACT_YEARLY_FILERS = f"""
SELECT *, (SELECT count(DISTINCT organization_id) FROM activity_entries
    WHERE year(effective_from) <= start_year) AS n_organizations_to_date
FROM (
    SELECT year(effective_from) AS start_year, count(*) AS n_entries,
        count(DISTINCT organization_id) AS n_organizations,
        count(DISTINCT nullif({sql.fold("description")}, '')) AS n_activities
    FROM activity_entries WHERE effective_from IS NOT NULL GROUP BY 1)
"""

EXACT_ACTIVITY_COUNTS = f"""
SELECT {sql.fold("description")} AS activity, count(*) AS n_entries
FROM activity_entries WHERE activity <> '' GROUP BY 1
"""

ENTRY_LIFETIMES = " UNION ALL ".join(f"""
    SELECT '{kind}' AS kind, year(effective_to) AS end_year,
        list_sort(list(effective_to - effective_from + 1)) AS days
    FROM {kind}_entries WHERE effective_to BETWEEN effective_from AND DATE '2025-06-30'
    GROUP BY end_year""" for kind in ("identifier", "name", "address", "activity"))
