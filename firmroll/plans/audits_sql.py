"""DuckDB SQL reference queries for the audit plans."""

from firmroll.plans import common_sql as sql

PROFILE_EXCLUSIONS = f"""
SELECT id AS organization_id, CASE
    WHEN terminated_on IS NOT NULL THEN 'terminated'
    WHEN deleted_at IS NOT NULL THEN 'deleted'
    WHEN source_register IS NULL THEN 'no_register'
    WHEN NOT EXISTS (SELECT 1 FROM identifier_entries
        WHERE organization_id = id AND effective_to IS NULL AND ipo IS NOT NULL)
        THEN 'no_identifier'
    WHEN named.entry_id IS NULL THEN 'no_name'
    WHEN named.name IS NULL OR named.name = '' THEN 'empty_name'
    ELSE 'number_taken' END AS reason
FROM organizations LEFT JOIN {sql.latest_entries("name_entries")} named ON named.organization_id = id
WHERE id NOT IN (SELECT organization_id FROM {sql.companies()})
"""

_VALUE_COLUMNS = {
    "identifier_entries": "ipo",
    "name_entries": "name",
    "address_entries": (
        "formatted_address, street, reg_number, building_number, postal_code, municipality, "
        "district, country"
    ),
    "activity_entries": "description",
}

REGISTER_QUALITY_REPORT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows,
        count(*) FILTER (effective_to IS NULL) AS n_current,
        count(*) FILTER (organization_id IS NULL) AS n_ownerless,
        count(organization_id) FILTER (organization_id NOT IN (SELECT id FROM organizations))
            AS n_orphans,
        count(*) FILTER (effective_from IS NULL) AS n_undated,
        count(*) FILTER (effective_to < effective_from) AS n_backward,
        count(*) FILTER (effective_to > DATE '2025-06-30') AS n_ending_later,
        count(*) FILTER (concat({value_cols}) = '') AS n_blank,
        count(*) - (SELECT count(*) FROM (
            SELECT DISTINCT organization_id, effective_from, effective_to, {value_cols} FROM {table}))
            AS n_repeats
    FROM {table}""" for table, value_cols in _VALUE_COLUMNS.items())

ICO_COLLISIONS = f"""
SELECT ico, count(*) AS n_rows, list_sort(list(DISTINCT organization_id)) AS organization_ids,
    max(organization_id) AS winner_id, arg_max(business_name, organization_id) AS winner_name,
    count(DISTINCT {sql.fold("business_name")}) AS n_names,
    bool_or(length(ipo::VARCHAR) > 8) AS truncated
FROM {sql.profiles()} GROUP BY ico HAVING count(*) > 1
"""

AMBIGUOUS_CURRENT_ENTRIES = " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS kind, organization_id, count(*) AS n_current,
        chosen.entry_id AS chosen_entry_id,
        count(*) FILTER (e.effective_from IS NOT DISTINCT FROM chosen.effective_from) AS n_tied,
        first(e.entry_id ORDER BY e.effective_from DESC, e.entry_id DESC)
            FILTER (e.effective_from IS NOT NULL) AS dated_entry_id
    FROM {kind}_entries e JOIN {sql.latest_entries(f"{kind}_entries")} chosen USING (organization_id)
    WHERE e.effective_to IS NULL GROUP BY organization_id, chosen.entry_id HAVING count(*) > 1"""
    for kind in ("name", "address")
)

OBSOLETE_CACHE_ROWS = f"""
SELECT ico, email, phone, keywords, created_at, concat(email, phone) <> '' AS has_contact
FROM company_cache WHERE ico NOT IN (SELECT ico FROM {sql.profiles()})
"""

RENUMBERED_CONTACTS = f"""
SELECT doomed.ico, email, phone, heir.organization_id, heir.ico AS new_ico,
    heir.ico IN (SELECT ico FROM company_cache c WHERE concat(c.email, c.phone) <> '') AS is_taken
FROM ({OBSOLETE_CACHE_ROWS}) doomed
JOIN identifier_entries carried ON lpad(carried.ipo::VARCHAR, 8, '0') = doomed.ico
JOIN {sql.companies()} heir ON heir.organization_id = carried.organization_id
WHERE has_contact
QUALIFY 1 = row_number() OVER (PARTITION BY doomed.ico ORDER BY heir.organization_id DESC, heir.ico)
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN was.{name} IS DISTINCT FROM will.{name} THEN '{name}' END"
    for name in sql.TEXT_ATTRIBUTES.split(", ")
)

SNAPSHOT_DIFF = f"""
SELECT * FROM (
    SELECT ico,
        CASE WHEN was.ico IS NULL THEN 'added' WHEN will.ico IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        list_filter([{_CHANGED_COLUMNS}], lambda name: name IS NOT NULL AND was.ico = will.ico)
            AS changed_fields,
        was.business_name AS old_name, will.business_name AS new_name
    FROM {sql.STORED_COMPANIES} was FULL JOIN {sql.companies()} will USING (ico))
WHERE change <> 'changed' OR len(changed_fields) > 0
"""

SNAPSHOT_CACHE_AUDIT = f"""
SELECT ico, 'not_cached' AS problem FROM {sql.STORED_COMPANIES}
WHERE ico NOT IN (SELECT ico FROM company_cache)
UNION ALL
SELECT ico, 'blank_name' FROM {sql.STORED_COMPANIES} WHERE {sql.fold("business_name")} = ''
UNION ALL
SELECT ico, 'not_published' FROM company_cache
WHERE ico NOT IN (SELECT ico FROM {sql.STORED_COMPANIES})
UNION ALL
SELECT ico, 'malformed_keywords' FROM company_cache
WHERE len(keywords) > least(30, len({sql.distinct_values("keywords")}))
UNION ALL
SELECT DISTINCT ico, 'unknown_label' FROM (SELECT ico, unnest(keywords) AS label FROM company_cache)
WHERE label <> '' AND label NOT IN (SELECT keyword FROM {sql.SLOVAK_TERMS})
"""

SHARED_ADDRESSES = f"""
SELECT folded_address, first(address ORDER BY uses DESC, address) AS usual_spelling,
    count(*) AS n_companies, count(DISTINCT nullif(sector, '')) AS n_sectors, min(ico) AS first_ico
FROM (
    SELECT *, {sql.fold("address")} AS folded_address, count(*) OVER (PARTITION BY address) AS uses
    FROM {sql.STORED_COMPANIES})
WHERE folded_address <> '' GROUP BY folded_address HAVING count(*) > 1
"""
