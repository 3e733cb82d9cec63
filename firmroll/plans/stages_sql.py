"""DuckDB reference queries for the intermediate results of each refresh stage."""

from firmroll.plans import common_sql as sql
from firmroll.plans.tagging_sql import RULE_SCORES
from firmroll.schemas import ENTRY_TABLES

ACTIVE_ORGANIZATIONS = (
    f"SELECT id, main_activity_code_id FROM organizations WHERE {sql.IS_ACTIVE}"
)

OPEN_ENTRIES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, organization_id, effective_from FROM {table}
    WHERE effective_to IS NULL AND organization_id IS NOT NULL"""
    for table in ENTRY_TABLES
)

COMPANY_NUMBERS = """
SELECT organization_id, ipo, lpad(ipo::VARCHAR, 8, '0') AS ico
FROM identifier_entries WHERE ipo IS NOT NULL
"""

ADDRESS_LINES = f"SELECT entry_id, {sql.ADDRESS_LINE} AS address FROM address_entries"

CURRENT_NAMES = f"SELECT organization_id, name AS business_name FROM {sql.latest_entries('name_entries')}"

NUMBERED_ORGANIZATIONS = f"""
SELECT organization_id, lpad(ipo::VARCHAR, 8, '0') AS ico FROM identifier_entries
WHERE ipo IS NOT NULL AND effective_to IS NULL
    AND organization_id IN (SELECT id FROM organizations WHERE {sql.IS_ACTIVE})
"""

ORGANIZATION_SECTORS = """
SELECT id, main_activity_code_id,
    (SELECT name FROM activity_codes c WHERE c.id = main_activity_code_id) AS sector
FROM organizations
"""

ORGANIZATION_ATTRIBUTES = f"""
SELECT organization_id, {sql.TEXT_ATTRIBUTES} FROM {sql.named_organizations()}
"""

RANKED_SEGMENTS = f"""
SELECT ico, coalesce(list(keyword ORDER BY rule_rank) FILTER (passed), []) AS labels,
    coalesce(list(hits ORDER BY rule_rank) FILTER (passed), []) AS hits
FROM {sql.STORED_COMPANIES} LEFT JOIN ({RULE_SCORES}) USING (ico) GROUP BY ico
"""

STORED_COMPANY_KEYWORDS = (
    f"SELECT ico, labels AS keywords FROM {sql.with_labels(sql.STORED_TEXTS)}"
)

ACCEPTED_FEED = f"SELECT seq, ico, business_name FROM {sql.ACCEPTED_FEED}"

WINNING_FEED = f"SELECT ico, seq, {sql.ATTRIBUTES} FROM {sql.DEDUPLICATED_FEED}"

FEED_COUNTS = f"""
SELECT count(*) AS row_count, count(DISTINCT ico) AS company_count FROM {sql.ACCEPTED_FEED}
"""

STAGED_KEYWORDS = f"""
SELECT ico, coalesce(keywords, []) AS keywords FROM company_feed WHERE ico <> ''
{sql.LATEST_PER_ICO}
"""
