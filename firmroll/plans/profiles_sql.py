"""DuckDB reference queries for the profile plans."""

from firmroll.plans import common_sql as sql

COMPANY_PROFILES = (
    f"SELECT organization_id, ico, {sql.ATTRIBUTES} FROM {sql.profiles()}"
)

CURRENT_ADDRESSES = f"""
SELECT organization_id, entry_id, {sql.ADDRESS_LINE} AS address FROM {sql.latest_entries("address_entries")}
"""

CURRENT_ACTIVITIES = """
SELECT organization_id, string_agg(description, '; ' ORDER BY description) AS business_activity,
    count(*) AS n_entries
FROM activity_entries WHERE effective_to IS NULL AND organization_id IS NOT NULL
GROUP BY organization_id
"""


def _companies_as_of(as_of: str) -> str:
    is_active = f"""coalesce(established_on <= {as_of}, true) AND coalesce(terminated_on > {as_of}, true)
        AND deleted_at IS NULL AND source_register IS NOT NULL"""
    is_effective = f"coalesce(effective_from <= {as_of}, true) AND coalesce(effective_to >= {as_of}, true)"
    return f"""SELECT {as_of} AS as_of, ico, organization_id, {sql.TEXT_ATTRIBUTES}
        FROM {sql.companies(is_active, is_effective)}"""


PROFILES_AS_OF = " UNION ALL ".join(
    _companies_as_of(f"DATE '{year}-12-31'") for year in (2009, 2014, 2019)
)
