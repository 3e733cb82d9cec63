"""A stored copy of the register, used to rebuild individual companies incrementally.

Every table is bucketed by organization. Two kinds of secondary index map to that key: from a
company number (ICO) to the organizations that have claimed it, and from an entry id to its
organization. Merging a delivery therefore reads only the buckets for its keys. It appends its own
rows and rewrites only the buckets in which it replaces an existing row.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from firmroll import schemas
from firmroll.concurrency import run_concurrently
from firmroll.operators import profiles
from firmroll.operators.keyed import replace_groups, union_all, upsert
from firmroll.operators.sifting import bloom_anti_join
from firmroll.operators.skew import skew_join
from firmroll.register import Register
from firmroll.sources.buckets import BucketedTable
from firmroll.sources.scratch import materialize
from firmroll.sources.store import Version

OWNER_KEY = "organization_id"
PROFILE_COLUMNS = ("ico", OWNER_KEY, *schemas.TEXT_ATTRIBUTES)

COMPANIES = BucketedTable("companies", ["ico"])
TABLES = {
    "organizations": BucketedTable("organizations", ["id"]),
    **{name: BucketedTable(name, [OWNER_KEY]) for name in schemas.ENTRY_TABLES},
}
# Stale or duplicate claims are harmless: at worst they cause an extra organization lookup.
_CLAIMS = BucketedTable("claims", ["ico"])
_ENTRY_OWNERS = {
    name: BucketedTable(f"{name}_owners", ["entry_id"])
    for name in ("name_entries", "address_entries")
}


def merge_delivery(
    version: Version, delivery: Mapping[str, DataFrame], restated: bool = False
) -> DataFrame:
    """Merge a delivery into the stored tables and return the ICOs it may affect.

    Organizations, names and addresses are upserted by id. Identifiers and activities have no id
    and are appended. If ``restated`` is true, they instead replace all existing rows with the same
    organization id, including a null id.
    """
    for name, df in delivery.items():
        version.create(name, df.schema)
    previous_version = replace(version, tables=dict(version.tables))
    merge_tasks = (
        partial(_merge_table, version, name, df, restated)
        for name, df in delivery.items()
    )
    affected_org_ids = union_all(run_concurrently(version.store.spark, *merge_tasks))
    if not any(previous_version.tables[name].folders for name in delivery):
        return version.read(_CLAIMS.name).select("ico")
    previous_identifiers = TABLES["identifier_entries"].read(
        previous_version, materialize(affected_org_ids.distinct())
    )
    return _extract_ico_claims(
        previous_identifiers.unionByName(delivery["identifier_entries"])
    ).select("ico")


def read_full_register(version: Version, fallback: Register) -> Register:
    """Read the stored register, using ``fallback`` for tables that are not in the store."""
    return replace(
        fallback,
        **{name: version.read(name) for name in TABLES if name in version.tables},
    )


def rebuild_companies(
    version: Version, fallback: Register, icos: DataFrame
) -> DataFrame:
    """Rebuild the companies that now hold ``icos``, using ``fallback`` for tables not in the store.

    Every organization that has claimed an ICO is considered, since the ICO may have been
    reassigned to any of them.
    """
    candidate_org_ids = materialize(
        _CLAIMS.read(version, icos).select(OWNER_KEY).distinct()
    )

    def read_candidate_rows(name: str) -> DataFrame:
        keys = candidate_org_ids.toDF(*TABLES[name].by)
        if name in version.tables:
            return materialize(TABLES[name].read(version, keys))
        return materialize(
            skew_join(getattr(fallback, name), keys, keys.columns, "left_semi")
        )

    candidate_dfs = run_concurrently(
        version.store.spark, *(partial(read_candidate_rows, name) for name in TABLES)
    )
    state = profiles.get_current_state(
        replace(fallback, **dict(zip(TABLES, candidate_dfs)))
    )
    identifiers = profiles.format_identifiers(state.identifier_entries)
    state = replace(
        state, identifier_entries=skew_join(identifiers, icos, ["ico"], "left_semi")
    )
    return materialize(profiles.build_companies(state).select(*PROFILE_COLUMNS))


def replace_companies(version: Version, icos: DataFrame, companies: DataFrame) -> None:
    """Replace the stored rows for ``icos`` with ``companies``, deleting ICOs with no new row."""

    def replace_rows(existing_df: DataFrame) -> DataFrame:
        return bloom_anti_join(existing_df, icos, ["ico"]).unionByName(companies)

    COMPANIES.rewrite(version, icos, replace_rows)


def _extract_ico_claims(identifier_entries: DataFrame) -> DataFrame:
    current_entries = profiles.filter_current_entries(identifier_entries)
    return profiles.format_identifiers(current_entries).select("ico", OWNER_KEY)


def _merge_table(
    version: Version, name: str, rows: DataFrame, restated: bool
) -> DataFrame:
    """Merge rows into one table and return the ids of organizations that gain or lose rows."""
    table = TABLES[name]
    affected_org_ids = rows.select(*table.by).toDF(OWNER_KEY)
    if name == "organizations":
        table.remove(
            version, materialize(table.read(version, rows).select("id")), ["id"]
        )
        table.append(version, rows)
    elif name in _ENTRY_OWNERS:
        index = _ENTRY_OWNERS[name]
        index_rows = rows.select("entry_id", OWNER_KEY)
        version.create(index.name, index_rows.schema)
        superseded_entries = materialize(index.read(version, index_rows))
        # An update may move an entry to another organization, which also affects the previous one.
        affected_org_ids = affected_org_ids.union(superseded_entries.select(OWNER_KEY))
        for target_table, new_rows in (table, rows), (index, index_rows):
            target_table.remove(version, superseded_entries, ["entry_id"])
            target_table.append(version, new_rows)
    elif restated:
        table.rewrite(
            version,
            rows,
            lambda existing_df: replace_groups(existing_df, rows, OWNER_KEY),
        )
    else:
        table.append(version, rows)
    if name == "identifier_entries":
        claims = _extract_ico_claims(rows)
        version.create(_CLAIMS.name, claims.schema)
        _CLAIMS.append(version, claims.distinct())
    return affected_org_ids
