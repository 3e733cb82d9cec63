"""Reports on how organizations changed over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmroll.operators import history, sketches
from firmroll.operators.skew import ensure_min_parallelism
from firmroll.plans.common import EXPORT_DATE, open_output_store, read_histories
from firmroll.sources.tables import read_table


def company_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each organization's name and address."""
    return history.build_timeline(
        *read_histories(spark, folder, "name", "address").values()
    )


def history_gaps_and_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps and overlaps between validity intervals in the name and address histories."""
    return history.find_gaps_and_overlaps(
        read_histories(spark, folder, "name", "address")
    )


def activity_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Merge overlapping and adjacent activity intervals into contiguous periods."""
    return history.merge_activity_periods(
        ensure_min_parallelism(read_table(spark, folder, "activity_entries"))
    )


def name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List name changes, ignoring formatting differences, to support lookup by former name."""
    return history.renamings(read_table(spark, folder, "name_entries"))


def relocation_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Count registered office relocations between districts per year."""
    return history.count_district_moves(read_table(spark, folder, "address_entries"))


def sector_demography(
    spark: SparkSession,
    folder: str,
    first_year: int = 1993,
    last_year: int = EXPORT_DATE.year,
) -> DataFrame:
    """Count founded, closed and active organizations by sector and year."""
    organizations = read_table(spark, folder, "organizations")
    codes = read_table(spark, folder, "activity_codes")
    return history.compute_business_demography(
        organizations, codes, first_year, last_year
    )


def approx_yearly_filers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save yearly sketches and use them to estimate distinct organization and activity counts."""
    summaries = sketches.yearly_summaries(
        ensure_min_parallelism(read_table(spark, folder, "activity_entries"))
    )
    saved_summaries = open_output_store(spark, output).save(
        "yearly_summaries", summaries
    )
    return sketches.estimate_yearly_counts(saved_summaries)


def approx_common_activities(
    spark: SparkSession, folder: str, min_share: float = 0.002
) -> DataFrame:
    """Return the most frequent activity descriptions with approximate counts."""
    entries = ensure_min_parallelism(read_table(spark, folder, "activity_entries"))
    return sketches.estimate_frequent_activities(entries, min_share)


def approx_entry_lifetimes(
    spark: SparkSession, folder: str, export_date: date = EXPORT_DATE
) -> DataFrame:
    """Estimate entry lifetime quantiles, which indicate how quickly a snapshot becomes stale."""
    histories = read_histories(
        spark, folder, "identifier", "name", "address", "activity"
    )
    return sketches.estimate_lifetime_quantiles(histories, export_date)
