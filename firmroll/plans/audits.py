"""Data quality checks to run before and after a refresh."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmroll.operators import audits, loading
from firmroll.operators.dictionary import DEFAULT_COUNTRY
from firmroll.operators.profiles import build_current_companies
from firmroll.plans.common import (
    EXPORT_DATE,
    Location,
    Stored,
    open_output_store,
    read_histories,
)
from firmroll.sources.dictionaries import load_dictionary
from firmroll.sources.tables import scan_registry


def profile_exclusions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write unpublished organizations to a quarantine table with their exclusion reason."""
    excluded = audits.find_excluded_organizations(scan_registry(spark, folder))
    return open_output_store(spark, output).save("quarantine", excluded)


def register_quality_report(
    spark: SparkSession, folder: str, export_date: date = EXPORT_DATE
) -> DataFrame:
    """Count orphaned rows, invalid dates, blank values and duplicates in the four history tables."""
    return audits.count_quality_failures(scan_registry(spark, folder), export_date)


def ico_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find company numbers shared by multiple profiles, which a refresh deduplicates."""
    return audits.find_ico_conflicts(scan_registry(spark, folder))


def ambiguous_current_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Find organizations with multiple current names or addresses, with tie-breaking details."""
    return audits.find_ambiguous_entries(
        read_histories(spark, folder, "name", "address")
    )


def obsolete_cache_rows(
    spark: SparkSession, folder: str, target: Location = None
) -> DataFrame:
    """Find cache rows the next refresh would delete, including manually entered contacts."""
    incoming_keys = (
        audits.get_profile_keys(scan_registry(spark, folder)).select("ico").distinct()
    )
    obsolete_rows = loading.find_obsolete_cache_rows(
        Stored(spark, folder, target).cache(), incoming_keys
    )
    return obsolete_rows.drop("updated_at").withColumn(
        "has_contact", loading.has_contact()
    )


def renumbered_contacts(
    spark: SparkSession, folder: str, target: Location = None
) -> DataFrame:
    """Find contacts the next refresh would delete only because the company number changed."""
    cache = Stored(spark, folder, target).cache()
    return audits.find_renumbered_contacts(scan_registry(spark, folder), cache)


def snapshot_diff(
    spark: SparkSession, folder: str, target: Location = None
) -> DataFrame:
    """Preview the companies that a refresh would insert, delete or update in a slot."""
    incoming_companies = build_current_companies(scan_registry(spark, folder))
    return audits.diff_companies(
        Stored(spark, folder, target).companies(), incoming_companies
    )


def snapshot_cache_audit(
    spark: SparkSession,
    folder: str,
    country: str = DEFAULT_COUNTRY,
    target: Location = None,
) -> DataFrame:
    """Find inconsistencies between a slot, its cache and the dictionary."""
    stored = Stored(spark, folder, target)
    dictionary = load_dictionary(spark, folder, country)
    return audits.find_cache_inconsistencies(
        stored.companies(), stored.cache(), dictionary
    )


def shared_addresses(
    spark: SparkSession, folder: str, target: Location = None
) -> DataFrame:
    """Find addresses where multiple companies are registered, such as virtual offices."""
    return audits.find_shared_addresses(Stored(spark, folder, target).companies())
