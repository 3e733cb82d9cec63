"""Current and point-in-time company profiles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmroll import schemas
from firmroll.operators import profiles
from firmroll.sources.tables import read_table, scan_registry

PAST_DATES = (date(2009, 12, 31), date(2014, 12, 31), date(2019, 12, 31))


def company_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current profiles of active companies, one row per current identifier entry."""
    return profiles.company_profiles(scan_registry(spark, folder))


def current_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each organization's latest current address, formatted as a single line."""
    entries = profiles.filter_current_entries(
        read_table(spark, folder, "address_entries")
    )
    return profiles.get_latest_address(entries).select(
        "organization_id", "entry_id", "address"
    )


def current_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each organization's current activities, sorted and concatenated, with their count."""
    entries = profiles.filter_current_entries(
        read_table(spark, folder, "activity_entries")
    )
    return profiles.concat_activities(entries)


def profiles_as_of(
    spark: SparkSession, folder: str, dates: Sequence[date] = PAST_DATES
) -> DataFrame:
    """Build point-in-time company snapshots for all dates in a single pass over the history."""
    states = profiles.get_states_as_of(scan_registry(spark, folder), dates)
    companies = profiles.build_companies(states, scope=["as_of"])
    return companies.select("as_of", "ico", "organization_id", *schemas.TEXT_ATTRIBUTES)
