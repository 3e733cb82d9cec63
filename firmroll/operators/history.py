"""Organization history derived from the register's effective-dated entries.

An entry is valid from ``effective_from`` to ``effective_to`` inclusive; a null end date means it is
open-ended. Entries without an organization ID or a start date are ignored.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.companies import format_address
from firmroll.functions.text import normalize_text
from firmroll.operators.intervals import merge_intervals, overlay
from firmroll.operators.keyed import filter_required_fields, union_all
from firmroll.operators.ordered import (
    Measure,
    PrecedingAggregator,
    highest,
    in_order,
    row_count,
)
from firmroll.operators.profiles import lookup_sector

ORGANIZATION_KEY = ["organization_id"]
ENTRY_ORDER = ["effective_from", "entry_id"]

# Sentinel epoch day for open-ended intervals, later than any valid date.
_OPEN_END_DAY = 2**40


def _filter_dated_entries(entries: DataFrame) -> DataFrame:
    return entries.filter("organization_id IS NOT NULL AND effective_from IS NOT NULL")


def _to_day_spans(entries: DataFrame) -> DataFrame:
    """Keep entries with a valid date range and add their ``first`` and ``last`` epoch days."""
    return (
        _filter_dated_entries(entries)
        .filter("effective_to IS NULL OR effective_to >= effective_from")
        .withColumn("first", F.unix_date("effective_from").cast("bigint"))
        .withColumn(
            "last", F.coalesce(F.unix_date("effective_to"), F.lit(_OPEN_END_DAY))
        )
    )


def _as_date(epoch_day: Column) -> Column:
    return F.when(
        epoch_day < _OPEN_END_DAY, F.date_from_unix_date(epoch_day.cast("int"))
    )


def _latest_entry(*value_cols: str) -> Measure:
    return highest(F.struct(*ENTRY_ORDER, *value_cols))


def build_timeline(name_entries: DataFrame, address_entries: DataFrame) -> DataFrame:
    """Return each organization's maximal date ranges with an unchanged name and address.

    Where entries overlap, the one with the latest start takes precedence, so an older entry applies
    again if a newer one ends first. Days with neither a name nor an address are excluded.
    """

    def to_intervals(entries: DataFrame, output_col: str, value: Column) -> DataFrame:
        return _to_day_spans(entries).select(
            *ORGANIZATION_KEY,
            F.col("first").alias("start"),
            (F.col("last") + 1).alias("stop"),
            F.struct(*ENTRY_ORDER, value.alias("value")).alias(output_col),
        )

    names = to_intervals(name_entries, "name", F.col("name"))
    addresses = to_intervals(address_entries, "address", format_address())
    boundaries = overlay(
        union_all([names, addresses]), "organization_id", ["name", "address"]
    )
    # An organization has at most one boundary per day, which bounds the window partition size.
    window = Window.partitionBy(*ORGANIZATION_KEY).orderBy("point")
    state = F.struct(
        F.col("name.value").alias("name"), F.col("address.value").alias("address")
    )
    return (
        boundaries.withColumn("state", state)
        .withColumn("before", F.lag("state").over(window))
        .filter("state IS DISTINCT FROM before")
        .select(
            *ORGANIZATION_KEY,
            _as_date(F.col("point")).alias("valid_from"),
            _as_date(F.lead("point").over(window) - 1).alias("valid_to"),
            "state.*",
        )
        .filter("name IS NOT NULL OR address IS NOT NULL")
    )


def find_gaps_and_overlaps(entries_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Return entries that do not start the day after all preceding entries of their kind end."""
    key = [*ORGANIZATION_KEY, "kind"]
    spans = union_all(
        _to_day_spans(entries).select(
            *ORGANIZATION_KEY, F.lit(kind).alias("kind"), "entry_id", "first", "last"
        )
        for kind, entries in entries_by_kind.items()
    )

    def with_previous_max_end(
        df: DataFrame, agg_preceding: PrecedingAggregator
    ) -> DataFrame:
        return agg_preceding(
            df, key, ["first", "entry_id"], covered=highest(F.col("last"))
        )

    days_between = F.col("first") - F.col("covered") - 1
    anomalies = in_order(spans, key, with_previous_max_end).filter(days_between != 0)
    return anomalies.select(
        "kind",
        "entry_id",
        *ORGANIZATION_KEY,
        F.when(days_between > 0, "gap").otherwise("overlap").alias("problem"),
        _as_date(F.col("covered")).alias("covered_to"),
        F.when(days_between > 0, days_between.cast("int")).alias("gap_days"),
    )


def merge_activity_periods(activity_entries: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent date ranges per organization and normalized activity."""
    spans = _to_day_spans(activity_entries).select(
        *ORGANIZATION_KEY,
        normalize_text("description").alias("activity"),
        "first",
        "last",
        F.lit(1).alias("n_entries"),
    )
    key = [*ORGANIZATION_KEY, "activity"]
    periods = merge_intervals(
        filter_required_fields(spans, "activity"), key, 1, ["n_entries"]
    )
    return periods.select(
        *key,
        _as_date(F.col("first")).alias("valid_from"),
        _as_date(F.col("last")).alias("valid_to"),
        "n_entries",
    )


def renamings(name_entries: DataFrame) -> DataFrame:
    """Number each organization's normalized name changes and flag reverts to an earlier name."""

    def detect_changes(
        entries: DataFrame, agg_preceding: PrecedingAggregator
    ) -> DataFrame:
        names = entries.select(
            *ORGANIZATION_KEY,
            *ENTRY_ORDER,
            "name",
            normalize_text("name").alias("folded"),
        )
        names = filter_required_fields(names, "folded")
        names = agg_preceding(
            names,
            ORGANIZATION_KEY,
            ENTRY_ORDER,
            previous=_latest_entry("folded", "name"),
        )
        changes = names.filter("folded IS DISTINCT FROM previous.folded")
        changes = agg_preceding(
            changes, ORGANIZATION_KEY, ENTRY_ORDER, names_before=row_count()
        )
        return agg_preceding(
            changes, [*ORGANIZATION_KEY, "folded"], ENTRY_ORDER, uses_before=row_count()
        )

    return (
        in_order(_filter_dated_entries(name_entries), ORGANIZATION_KEY, detect_changes)
        .filter("previous IS NOT NULL")
        .select(
            *ORGANIZATION_KEY,
            F.col("names_before").cast("int").alias("change_no"),
            F.col("effective_from").alias("changed_on"),
            F.col("previous.name").alias("old_name"),
            F.col("name").alias("new_name"),
            F.col("uses_before").isNotNull().alias("reverted"),
        )
    )


def count_district_moves(address_entries: DataFrame) -> DataFrame:
    """Count yearly moves between normalized districts, both gross and net of reverse moves."""

    def with_previous_district(
        entries: DataFrame, agg_preceding: PrecedingAggregator
    ) -> DataFrame:
        addresses = entries.select(
            *ORGANIZATION_KEY,
            *ENTRY_ORDER,
            normalize_text("district").alias("district"),
        )
        addresses = filter_required_fields(addresses, "district")
        return agg_preceding(
            addresses, ORGANIZATION_KEY, ENTRY_ORDER, previous=_latest_entry("district")
        )

    flows = (
        in_order(
            _filter_dated_entries(address_entries),
            ORGANIZATION_KEY,
            with_previous_district,
        )
        .filter("district != previous.district")
        .groupBy(
            F.year("effective_from").alias("move_year"),
            F.col("previous.district").alias("from_district"),
            F.col("district").alias("to_district"),
        )
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct(*ORGANIZATION_KEY).alias("n_organizations"),
        )
    )
    district_cols = ("from_district", "to_district")
    bidirectional_total = F.sum("n_moves").over(
        Window.partitionBy(
            "move_year", F.least(*district_cols), F.greatest(*district_cols)
        )
    )
    return flows.withColumn("net_moves", 2 * F.col("n_moves") - bidirectional_total)


def compute_business_demography(
    organizations: DataFrame, activity_codes: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Count organizations founded, closed and active at year end, per sector and year."""
    eligible = organizations.filter(
        "deleted_at IS NULL AND source_register IS NOT NULL AND established_on IS NOT NULL "
        "AND (terminated_on IS NULL OR terminated_on >= established_on)"
    )
    cohorts = (
        lookup_sector(eligible, activity_codes)
        .groupBy(
            F.coalesce("sector", F.lit("")).alias("sector"),
            F.year("established_on").alias("founded"),
            F.year("terminated_on").alias("closed"),
        )
        .count()
    )

    def count_organizations(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("count")).otherwise(0))

    is_active = (
        "founded <= calendar_year AND (closed IS NULL OR closed > calendar_year)"
    )
    years = F.sequence(F.lit(first_year), F.lit(last_year))
    return (
        cohorts.withColumn("calendar_year", F.explode(years))
        .groupBy("sector", "calendar_year")
        .agg(
            count_organizations("founded = calendar_year").alias("n_founded"),
            count_organizations("closed = calendar_year").alias("n_closed"),
            count_organizations(is_active).alias("n_living"),
        )
    )
