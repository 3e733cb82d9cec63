"""Consolidation of the register's history tables into company profiles.

Each history table is reduced to one row per organization before joining, so those joins share the
same partitioning and have no hot keys. Functions that take ``scope`` process several snapshots of
the register at once; ``scope`` lists the columns that identify a snapshot.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll import schemas
from firmroll.functions.companies import format_address, format_ico
from firmroll.operators.keyed import first_per_key, filter_required_fields
from firmroll.operators.skew import find_hot_keys, skew_join
from firmroll.register import Register
from firmroll.session import get_activity_collation, max_group_rows

ACTIVITY_SEPARATOR = "; "

_IS_ACTIVE = (
    "terminated_on IS NULL AND deleted_at IS NULL AND source_register IS NOT NULL"
)
_IS_CURRENT = "effective_to IS NULL AND organization_id IS NOT NULL"
# Per-table predicates of ``get_current_state``, in portable SQL for pushdown to a source database.
CURRENT_ROW_FILTERS = {
    "organizations": _IS_ACTIVE,
    **dict.fromkeys(schemas.ENTRY_TABLES, _IS_CURRENT),
}


def filter_active_organizations(organizations: DataFrame) -> DataFrame:
    """Keep organizations that are neither terminated nor deleted and have a source register."""
    return organizations.filter(_IS_ACTIVE)


def filter_current_entries(history: DataFrame) -> DataFrame:
    """Keep open-ended entries that have an organization id. Dates are not compared with today."""
    return history.filter(_IS_CURRENT)


def get_current_state(register: Register) -> Register:
    """Return the active organizations and all current entries."""
    return register.narrow(filter_active_organizations, filter_current_entries)


def get_states_as_of(register: Register, dates: Sequence[date]) -> Register:
    """Return the organizations and entries in effect on each date, with that date as ``as_of``."""
    as_of_dates = F.array(*map(F.lit, sorted(set(dates))))

    def explode_effective_dates(
        df: DataFrame, start_col: str, end_date: Column
    ) -> DataFrame:
        effective_dates = F.filter(
            as_of_dates,
            lambda day: day.between(
                F.coalesce(start_col, day), F.coalesce(end_date, day)
            ),
        )
        return df.withColumn("as_of", F.explode(effective_dates))

    def snapshot_organizations(df: DataFrame) -> DataFrame:
        registered = df.filter("deleted_at IS NULL AND source_register IS NOT NULL")
        return explode_effective_dates(
            registered, "established_on", F.date_sub("terminated_on", 1)
        )

    def snapshot_entries(df: DataFrame) -> DataFrame:
        linked_entries = df.filter("organization_id IS NOT NULL")
        return explode_effective_dates(
            linked_entries, "effective_from", F.col("effective_to")
        )

    return register.narrow(snapshot_organizations, snapshot_entries)


def _organization_key(scope: Sequence[str]) -> list[str]:
    return ["organization_id", *scope]


def get_latest_entries(entries: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the latest entry per organization.

    A null ``effective_from`` counts as latest. Ties are broken by the highest ``entry_id``.
    """
    latest_first = [F.desc_nulls_first("effective_from"), F.desc("entry_id")]
    return first_per_key(entries, _organization_key(scope), latest_first)


def get_latest_name(entries: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each organization's latest name as ``business_name``, even if it is null or empty."""
    latest = get_latest_entries(entries, scope)
    return latest.select(
        *_organization_key(scope), F.col("name").alias("business_name")
    )


def format_addresses(entries: DataFrame) -> DataFrame:
    """Add a single-line ``address`` to each address entry."""
    return entries.withColumn("address", format_address())


def get_latest_address(entries: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each organization's latest address, with its entry id, municipality and district."""
    latest = get_latest_entries(format_addresses(entries), scope)
    return latest.select(
        *_organization_key(scope), "entry_id", "address", "municipality", "district"
    )


def concat_activities(entries: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Concatenate each organization's sorted descriptions into ``business_activity``.

    Duplicates and empty descriptions are kept and nulls are skipped; ``n_entries`` counts all
    entries. Sorting is by code point unless the session configures a collation. A key-only count
    first detects hot keys. All other organizations are then aggregated in a single shuffle.
    """
    spark = entries.sparkSession
    key_cols = _organization_key(scope)
    collation = get_activity_collation(spark)
    order = (
        [F.collate("description", collation), "description"]
        if collation
        else ["description"]
    )
    entries = entries.select(*key_cols, "description")
    hot_keys = find_hot_keys(entries, key_cols, max_group_rows(spark))
    if hot_keys is None:
        concatenated = entries.groupBy(*key_cols).agg(
            *_concat_aggregates(order, F.lit(True))
        )
    else:
        concatenated = _concat_by_ranges(entries, hot_keys, order)
    return concatenated.selectExpr(*key_cols, "text AS business_activity", "n_entries")


def _concat_aggregates(
    order: Sequence[Column | str], condition: Column
) -> list[Column]:
    """Return aggregates for ``text`` (descriptions matching ``condition``) and ``n_entries``."""
    should_collect = condition & F.isnotnull("description")
    # Plain strings produce much less shuffle data than structs.
    use_strings = len(order) == 1
    collected = F.collect_list(
        F.when(should_collect, F.col(order[0]) if use_strings else F.struct(*order))
    )
    descriptions = (
        F.sort_array(collected)
        if use_strings
        else F.sort_array(collected)["description"]
    )
    text = F.when(F.size(collected) > 0, F.array_join(descriptions, ACTIVITY_SEPARATOR))
    return [text.alias("text"), F.count("*").alias("n_entries")]


def _concat_by_ranges(
    entries: DataFrame, hot_keys: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Concatenate descriptions, range-partitioning ``hot_keys`` to spread their work across tasks.

    The first shuffle fully aggregates the other keys, but only collapses a hot key's duplicates
    into counts. Each range is then sorted and concatenated separately, so the final task for a hot
    key only has to combine the partial results in order.
    """
    key_cols = hot_keys.columns
    is_hot_key = F.isnotnull("mark")
    # Both consumers of ``runs`` reuse one shuffle, so the descriptions are scanned once. Exchange
    # reuse requires the same aggregates in the same order, which listing this one first ensures.
    is_large = (F.count("mark") == F.count("*")).alias("is_large")
    runs = (
        entries.join(hot_keys.withColumn("mark", F.lit(True)), key_cols, "left")
        .withColumn("repeated", F.when(is_hot_key, F.col("description")))
        .groupBy(*key_cols, "repeated")
        .agg(is_large, *_concat_aggregates(order, ~is_hot_key))
        .withColumnRenamed("repeated", "description")
    )
    partitioned = runs.filter("is_large").repartitionByRange(*key_cols, *order)
    partitioned = partitioned.withColumn("_range", F.spark_partition_id())
    concatenated = _concat_runs(
        _concat_runs(partitioned, [*key_cols, "_range"], order), key_cols, order
    )
    return runs.filter("NOT is_large").drop("is_large").unionByName(concatenated)


def _concat_runs(
    runs: DataFrame, key_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Concatenate each key's runs of entries, in sort order, into a single run.

    A run has ``n_entries`` entries and starts with ``description``. If its ``text`` is null, it is
    run-length encoded: every entry equals that description.
    """

    def decode_run(run: Column) -> Column:
        suffix = F.concat(F.lit(ACTIVITY_SEPARATOR), run["description"])
        repeated_suffix = F.repeat(suffix, (run["n_entries"] - 1).cast("int"))
        return F.coalesce(run["text"], F.concat(run["description"], repeated_suffix))

    run_struct = F.when(
        F.isnotnull("description"), F.struct(*order, "n_entries", "text")
    )
    grouped = runs.groupBy(*key_cols).agg(
        F.sort_array(F.collect_list(run_struct)).alias("runs"),
        F.sum("n_entries").alias("n_entries"),
    )
    text = F.array_join(F.transform("runs", decode_run), ACTIVITY_SEPARATOR)
    return grouped.select(
        *key_cols,
        F.get("runs", 0)["description"].alias("description"),
        F.when(F.size("runs") > 0, text).alias("text"),
        "n_entries",
    )


def format_identifiers(entries: DataFrame) -> DataFrame:
    """Keep identifier entries with a non-null ``ipo`` and add its formatted value as ``ico``."""
    return entries.filter("ipo IS NOT NULL").withColumn("ico", format_ico(F.col("ipo")))


def get_named_organizations(
    organizations: DataFrame, name_entries: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return organizations whose latest name is non-empty, with no fallback to older names."""
    names = filter_required_fields(
        get_latest_name(name_entries, scope), "business_name"
    )
    keyed_orgs = organizations.withColumnRenamed("id", "organization_id")
    return keyed_orgs.select(*_organization_key(scope), "main_activity_code_id").join(
        names, _organization_key(scope)
    )


def lookup_sector(organizations: DataFrame, activity_codes: DataFrame) -> DataFrame:
    """Add the name of the main activity code as ``sector``, or null if the code is unknown."""
    sectors = activity_codes.selectExpr("id AS main_activity_code_id", "name AS sector")
    return organizations.join(sectors, "main_activity_code_id", "left")


def join_attributes(
    named_orgs: DataFrame,
    state: Register,
    scope: Sequence[str] = (),
    has_hot_keys: bool = True,
) -> DataFrame:
    """Left join each organization's sector, address and activities.

    If ``named_orgs`` is known not to be skewed, set ``has_hot_keys`` to False so the joins reuse
    the existing partitioning of the addresses and activities.
    """
    key_cols = _organization_key(scope)
    with_sector = lookup_sector(named_orgs, state.activity_codes)
    addresses = get_latest_address(state.address_entries, scope).drop("entry_id")
    activities = concat_activities(state.activity_entries, scope).drop("n_entries")
    if has_hot_keys:
        return skew_join(
            with_sector, addresses.join(activities, key_cols, "full"), key_cols, "left"
        )
    return with_sector.join(addresses, key_cols, "left").join(
        activities, key_cols, "left"
    )


def build_organization_profiles(state: Register) -> DataFrame:
    """Build one row per named organization, with all its attributes but no ico."""
    return join_attributes(
        get_named_organizations(state.organizations, state.name_entries), state
    )


def join_identifiers(
    organizations: DataFrame,
    identifier_entries: DataFrame,
    scope: Sequence[str] = (),
    has_hot_keys: bool = True,
) -> DataFrame:
    """Join organizations to their identifiers, giving one row per entry with a non-null ``ipo``."""
    identifiers = format_identifiers(identifier_entries).select(
        *_organization_key(scope), "ipo", "ico"
    )
    if has_hot_keys:
        return skew_join(identifiers, organizations, _organization_key(scope))
    return identifiers.join(organizations, _organization_key(scope))


def resolve_ico_owners(candidates: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Keep the row with the highest organization id per ico; ``n_rows`` counts the candidates."""
    key_cols = ["ico", *scope]
    payload = F.struct(
        *(name for name in candidates.columns if name not in (*key_cols, "ipo"))
    )
    owners = candidates.groupBy(*key_cols).agg(
        F.max_by(payload, "organization_id").alias("claim"),
        F.count("*").alias("n_rows"),
    )
    return owners.select(*key_cols, "claim.*", "n_rows")


def _with_null_coordinates(profiles: DataFrame) -> DataFrame:
    null_double = F.lit(None).cast("double")
    return profiles.withColumns({"latitude": null_double, "longitude": null_double})


def project_profile(profiles: DataFrame) -> DataFrame:
    """Select the published profile columns. Coordinates are null because the register has none."""
    return _with_null_coordinates(profiles).select(
        "organization_id", "ico", *schemas.ATTRIBUTES
    )


def company_profiles(register: Register) -> DataFrame:
    """Build one profile per current identifier entry of every active, named organization."""
    state = get_current_state(register)
    return project_profile(
        join_identifiers(build_organization_profiles(state), state.identifier_entries)
    )


def build_companies(state: Register, scope: Sequence[str] = ()) -> DataFrame:
    """Build one profile per ico from a register snapshot, including location and ``n_rows``.

    Rows are deduplicated by ico before addresses and activities are joined, so long strings are
    never shuffled by ico. Those joins reuse the partitioning by organization, unless an
    organization has enough identifiers to require a skew join.
    """
    identifiers = state.identifier_entries
    max_rows = max_group_rows(identifiers.sparkSession)
    has_hot_keys = (
        find_hot_keys(identifiers, _organization_key(scope), max_rows) is not None
    )
    named_orgs = get_named_organizations(state.organizations, state.name_entries, scope)
    owners = resolve_ico_owners(
        join_identifiers(named_orgs, identifiers, scope, has_hot_keys), scope
    )
    return _with_null_coordinates(join_attributes(owners, state, scope, has_hot_keys))


def build_current_companies(register: Register) -> DataFrame:
    """Build ``company_profiles`` deduplicated by ico, keeping the highest organization id's row."""
    return build_companies(get_current_state(register))
