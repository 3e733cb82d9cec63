"""Declared schemas of the input and target tables, as DDL."""

_VALIDITY_DDL = "effective_from date, effective_to date, updated_at timestamp"
_ATTRIBUTES_DDL = (
    "business_name string, business_activity string, sector string, address string, "
    "latitude double, longitude double"
)

TAGGED_FIELDS = ("business_name", "business_activity", "sector")
TEXT_ATTRIBUTES = (*TAGGED_FIELDS, "address")
ATTRIBUTES = (*TEXT_ATTRIBUTES, "latitude", "longitude")

REGISTER_SCHEMAS = {
    "organizations": (
        "id bigint, main_activity_code_id bigint, established_on date, terminated_on date, "
        "deleted_at timestamp, source_register string, updated_at timestamp"
    ),
    "identifier_entries": f"organization_id bigint, ipo bigint, {_VALIDITY_DDL}",
    "name_entries": f"entry_id bigint, organization_id bigint, name string, {_VALIDITY_DDL}",
    "address_entries": (
        "entry_id bigint, organization_id bigint, formatted_address string, street string, "
        "reg_number bigint, building_number string, postal_code string, municipality string, "
        f"district string, country string, {_VALIDITY_DDL}"
    ),
    "activity_entries": f"organization_id bigint, description string, {_VALIDITY_DDL}",
    "activity_codes": "id bigint, name string",
}
ENTRY_TABLES = (
    "identifier_entries",
    "name_entries",
    "address_entries",
    "activity_entries",
)

# A slot table holds company rows plus one meta row that indicates whether the slot is live.
SLOT_SCHEMA = (
    f"row_type string, ico string, {_ATTRIBUTES_DDL}, is_active boolean, batch_id string, "
    "loaded_at timestamp, row_count bigint, updated_at timestamp"
)
COMPANIES_SCHEMA = (
    f"row_type string, ico string, {_ATTRIBUTES_DDL}, updated_at timestamp"
)
STAGE_SCHEMA = "ico string, keywords array<string>"
OPEN_STAGES_SCHEMA = (
    "stage_id string, kind string, opened_at timestamp, n_rows bigint, slot string, "
    "based_on string"
)
MERGED_STAGES_SCHEMA = (
    "stage_id string, kind string, n_rows bigint, merged_at timestamp"
)
CACHE_SCHEMA = (
    "ico string, email string, phone string, keywords array<string>, "
    "created_at timestamp, updated_at timestamp"
)

# Tables maintained by the streaming queries over register entries.
PROFILES_SCHEMA = (
    "ico string, organization_id bigint, business_name string, business_activity string, "
    "sector string, address string"
)
FILINGS_SCHEMA = (
    "organization_id bigint, first_at timestamp, last_at timestamp, "
    "n_entries bigint, n_current bigint"
)
CHANGES_SCHEMA = "organization_id bigint, kind string, entry_id bigint, updated_at timestamp, name string"
FLAGS_SCHEMA = (
    "name_entry_id bigint, address_entry_id bigint, organization_id bigint, name string, "
    "flagged_at timestamp"
)

TABLE_SCHEMAS = {
    **REGISTER_SCHEMAS,
    "keyword_dictionaries": "country_code string, body string",
    "companies_a": SLOT_SCHEMA,
    "companies_b": SLOT_SCHEMA,
    "company_cache": CACHE_SCHEMA,
    "company_feed": (
        f"seq bigint, ico string, {_ATTRIBUTES_DDL}, keywords array<string>, sent_at timestamp"
    ),
    "client_profiles": (
        "profile_id bigint, country_code string, company_name string, website string, "
        "city string, targets array<string>, keywords array<string>"
    ),
    "documents": "doc_id bigint, text string",
}
