"""Audits that report what a refresh would silently drop, merge or change."""

from collections.abc import Mapping
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll import schemas
from firmroll.functions.companies import ICO_WIDTH
from firmroll.functions.lists import distinct_non_empty
from firmroll.functions.text import normalize_text
from firmroll.operators import profiles
from firmroll.operators.dictionary import Dictionary
from firmroll.operators.keyed import (
    deduplicate_keep_last,
    filter_required_fields,
    union_all,
)
from firmroll.operators.loading import has_contact, find_obsolete_cache_rows
from firmroll.operators.skew import skew_join, compute_partition_count
from firmroll.operators.tagging import DEFAULT_LIMIT
from firmroll.register import Register

# Target number of entries aggregated per task in the quality report, regardless of table size.
ENTRIES_PER_TASK = 250_000

_BOOKKEEPING = ("entry_id", "updated_at")
_PLACE = "folded_address"
_PLACEMENT = ("organization_id", "effective_from", "effective_to")


def _matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the true conditions, in the given order."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def get_profile_keys(register: Register) -> DataFrame:
    """Return each company profile's key and name without reading addresses or activities."""
    state = profiles.get_current_state(register)
    named = profiles.get_named_organizations(state.organizations, state.name_entries)
    return profiles.join_identifiers(named, state.identifier_entries)


def find_excluded_organizations(register: Register) -> DataFrame:
    """Return every unpublished organization with the first applicable exclusion ``reason``."""
    state = profiles.get_current_state(register)

    def flag_organizations(df: DataFrame, flag: str) -> DataFrame:
        return df.select("organization_id").distinct().withColumn(flag, F.lit(True))

    flagged = register.organizations.withColumnRenamed("id", "organization_id")
    for flags in (
        flag_organizations(
            profiles.format_identifiers(state.identifier_entries), "is_numbered"
        ),
        profiles.get_latest_name(state.name_entries).withColumn(
            "has_name", F.lit(True)
        ),
        flag_organizations(
            profiles.resolve_ico_owners(get_profile_keys(register)), "is_published"
        ),
    ):
        flagged = flagged.join(flags, "organization_id", "left")
    reason = (
        F.when(F.isnotnull("terminated_on"), "terminated")
        .when(F.isnotnull("deleted_at"), "deleted")
        .when(F.isnull("source_register"), "no_register")
        .when(F.isnull("is_numbered"), "no_identifier")
        .when(F.isnull("has_name"), "no_name")
        .when(F.coalesce("business_name", F.lit("")) == "", "empty_name")
        .otherwise("number_taken")
    )
    return flagged.filter(F.isnull("is_published")).select(
        "organization_id", reason.alias("reason")
    )


def find_renumbered_contacts(register: Register, cache: DataFrame) -> DataFrame:
    """Map contacts that a refresh would delete to their company's ``new_ico``.

    Among published organizations that ever had the old ICO, take the one with the highest ID and
    use its lowest published ICO. ``is_taken`` indicates whether the new ICO already has contacts.
    """
    owners = profiles.resolve_ico_owners(get_profile_keys(register))
    with_contacts = cache.filter(has_contact())
    obsolete = find_obsolete_cache_rows(with_contacts, owners).select(
        "ico", "email", "phone"
    )
    ico_history = profiles.format_identifiers(register.identifier_entries)
    published = owners.groupBy("organization_id").agg(F.min("ico").alias("new_ico"))
    former_owners = skew_join(
        ico_history.select("ico", "organization_id"), obsolete, ["ico"]
    )
    successors = deduplicate_keep_last(
        skew_join(former_owners, published, ["organization_id"]),
        ["ico"],
        "organization_id",
    )
    taken_icos = with_contacts.selectExpr("ico AS new_ico", "true AS is_taken")
    return (
        skew_join(successors, taken_icos, ["new_ico"], "left")
        .fillna(False, ["is_taken"])
        .select("ico", "email", "phone", "organization_id", "new_ico", "is_taken")
    )


def count_quality_failures(register: Register, export_date: date) -> DataFrame:
    """Count the rows failing each data quality check per history table. A row may fail several."""
    histories = register.histories()
    n_partitions = {
        name: compute_partition_count(df, ENTRIES_PER_TASK)
        for name, df in histories.items()
    }

    def deduplicate_with_counts(name: str, entries: DataFrame) -> DataFrame:
        data_cols = [column for column in entries.columns if column not in _BOOKKEEPING]
        values = [
            F.col(column).cast("string")
            for column in data_cols
            if column not in _PLACEMENT
        ]
        is_blank = F.concat_ws("", *values) == ""
        # Nearly all entries are unique, so map-side aggregation would buffer a whole input split.
        counts = (
            entries.repartition(n_partitions[name], *data_cols)
            .groupBy(*data_cols)
            .count()
        )
        return counts.select(
            F.lit(name).alias("table_name"),
            *_PLACEMENT,
            is_blank.alias("is_blank"),
            "count",
        )

    checks = {
        "n_rows": F.lit(True),
        "n_current": F.isnull("effective_to"),
        "n_ownerless": F.isnull("organization_id"),
        "n_orphans": F.isnotnull("organization_id"),
        "n_undated": F.isnull("effective_from"),
        "n_backward": F.col("effective_to") < F.col("effective_from"),
        "n_ending_later": F.col("effective_to") > F.lit(export_date),
        "n_blank": F.col("is_blank"),
    }
    metrics = {name: F.when(cond, F.col("count")) for name, cond in checks.items()}
    metrics["n_repeats"] = F.col("count") - 1
    known_ids = register.organizations.selectExpr(
        "id AS organization_id", "true AS is_known"
    )
    # Aggregate per organization before joining so that the join has no hot keys.
    per_organization = (
        union_all(deduplicate_with_counts(name, df) for name, df in histories.items())
        .groupBy("table_name", "organization_id")
        .agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
        .repartition(sum(n_partitions.values()), "organization_id")
        .join(known_ids, "organization_id", "left")
        .withColumn("n_orphans", F.when(F.isnull("is_known"), F.col("n_orphans")))
    )
    table_names = known_ids.sparkSession.createDataFrame(
        pa.table({"table_name": list(histories)})
    )
    return (
        union_all([per_organization, table_names])
        .groupBy("table_name")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics))
    )


def find_ico_conflicts(register: Register) -> DataFrame:
    """Return ICOs with multiple profiles, along with the candidate organizations and the winner."""
    candidates = (
        get_profile_keys(register)
        .groupBy("ico", "organization_id", "business_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.max(F.length("ipo") > ICO_WIDTH).alias("truncated"),
        )
        .withColumn("folded_name", normalize_text("business_name"))
    )
    return (
        candidates.groupBy("ico")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sort_array(F.collect_list("organization_id")).alias("organization_ids"),
            F.max("organization_id").alias("winner_id"),
            F.max_by("business_name", "organization_id").alias("winner_name"),
            F.count_distinct("folded_name").alias("n_names"),
            F.max("truncated").alias("truncated"),
        )
        .filter("n_rows > 1")
    )


def find_ambiguous_entries(histories: Mapping[str, DataFrame]) -> DataFrame:
    """Return organizations with multiple current entries of a kind, with tie-break details."""
    current = union_all(
        profiles.filter_current_entries(entries).select(
            F.lit(kind).alias("kind"), "organization_id", "effective_from", "entry_id"
        )
        for kind, entries in histories.items()
    )
    by_start_date = current.groupBy("kind", "organization_id", "effective_from").agg(
        F.count("*").alias("n_entries"), F.max("entry_id").alias("entry_id")
    )
    date_nulls_last = F.coalesce(F.unix_date("effective_from"), F.lit(2**31))
    return (
        by_start_date.groupBy("kind", "organization_id")
        .agg(
            F.sum("n_entries").alias("n_current"),
            F.max_by("entry_id", date_nulls_last).alias("chosen_entry_id"),
            F.max_by("n_entries", date_nulls_last).alias("n_tied"),
            F.max_by("entry_id", "effective_from").alias("dated_entry_id"),
        )
        .filter("n_current > 1")
    )


def diff_companies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return added, removed and changed companies. Both inputs must have one row per ICO."""
    fields = schemas.TEXT_ATTRIBUTES
    joined = old.select("ico", F.struct(*fields).alias("old")).join(
        new.select("ico", F.struct(*fields).alias("new")), "ico", "full"
    )
    is_matched = F.isnotnull("old") & F.isnotnull("new")
    field_changed = {
        name: is_matched & ~F.col("old")[name].eqNullSafe(F.col("new")[name])
        for name in fields
    }
    change = (
        F.when(is_matched, "changed")
        .when(F.isnull("old"), "added")
        .otherwise("removed")
    )
    return joined.filter("old IS DISTINCT FROM new").select(
        "ico",
        change.alias("change"),
        _matching_condition_names(field_changed).alias("changed_fields"),
        F.col("old.business_name").alias("old_name"),
        F.col("new.business_name").alias("new_name"),
    )


def find_cache_inconsistencies(
    companies: DataFrame, cache: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Return one row per ICO and inconsistency between a slot, its cache and the dictionary."""
    labels = distinct_non_empty("keywords")
    is_malformed = (F.size(labels) < F.size("keywords")) | (
        F.size("keywords") > DEFAULT_LIMIT
    )
    joined = companies.select(
        "ico", (normalize_text("business_name") == "").alias("is_blank")
    ).join(cache.select("ico", is_malformed.alias("is_malformed")), "ico", "full")
    problems = _matching_condition_names(
        {
            "not_cached": F.isnull("is_malformed"),
            "blank_name": F.col("is_blank"),
            "not_published": F.isnull("is_blank"),
            "malformed_keywords": F.col("is_malformed"),
        }
    )
    cached_labels = cache.select("ico", F.explode(labels).alias("keyword"))
    unknown = skew_join(
        cached_labels, dictionary.terms.select("keyword"), ["keyword"], "left_anti"
    )
    return joined.select("ico", F.explode(problems).alias("problem")).unionByName(
        unknown.select("ico", F.lit("unknown_label").alias("problem")).distinct()
    )


def find_shared_addresses(companies: DataFrame) -> DataFrame:
    """Return normalized addresses shared by multiple companies, with the most common spelling."""
    variants = companies.groupBy("address", "sector").agg(
        F.count("*").alias("n"), F.min("ico").alias("ico")
    )
    variants = filter_required_fields(
        variants.withColumn(_PLACE, normalize_text("address")), _PLACE
    )
    shared_addresses = (
        variants.groupBy(_PLACE, "address")
        .agg(F.sum("n").alias("n"), F.min("ico").alias("ico"))
        .groupBy(_PLACE)
        .agg(
            F.min_by("address", F.struct(-F.col("n"), "address")).alias(
                "usual_spelling"
            ),
            F.sum("n").alias("n_companies"),
            F.min("ico").alias("first_ico"),
        )
        .filter("n_companies > 1")
    )
    sector_counts = variants.groupBy(_PLACE).agg(
        F.count_distinct(F.nullif("sector", F.lit(""))).alias("n_sectors")
    )
    return shared_addresses.join(sector_counts, _PLACE).select(
        _PLACE, "usual_spelling", "n_companies", "n_sectors", "first_ico"
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts per column, plus empty and character counts for strings.

    All values are cast to strings and keyed by column index so they share a single aggregation.
    """
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]

    def unpivot_table(table: str) -> DataFrame:
        # Use epoch microseconds: distinct timestamps can have the same local time when DST ends.
        stack_args = [
            f"{index}, string({f'unix_micros({name})' if dtype == 'timestamp' else name})"
            for index, (source_table, name, dtype) in enumerate(columns)
            if source_table == table
        ]
        return tables[table].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (id, value)"
        )

    def weighted_sum(metric: Column) -> Column:
        return F.coalesce(F.sum(metric.cast("bigint") * F.col("count")), F.lit(0))

    value_counts = union_all(map(unpivot_table, tables)).groupBy("id", "value").count()
    column_ids = value_counts.sparkSession.range(len(columns), numPartitions=1)
    table_name, column_name, dtype = (
        F.lit(list(metadata))[F.col("id")] for metadata in zip(*columns)
    )
    return (
        union_all([value_counts, column_ids])
        .groupBy("id")
        .agg(
            table_name.alias("table_name"),
            column_name.alias("column_name"),
            weighted_sum(F.lit(1)).alias("n_rows"),
            weighted_sum(F.isnull("value")).alias("n_null"),
            F.count("value").alias("n_distinct"),
            F.when(dtype == "string", weighted_sum(F.col("value") == "")).alias(
                "n_empty"
            ),
            F.when(dtype == "string", weighted_sum(F.length("value"))).alias("n_chars"),
        )
        .drop("id")
    )
