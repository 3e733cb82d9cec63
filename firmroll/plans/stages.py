"""Intermediate results of each refresh stage, for tracing where a company is dropped or changed.

Stages with a dedicated report, such as ``current_addresses`` or ``term_matches``, are in the
other plan modules.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll import schemas
from firmroll.operators import loading, profiles, tagging
from firmroll.operators.dictionary import DEFAULT_COUNTRY
from firmroll.operators.keyed import deduplicate_keep_last, union_all
from firmroll.plans.common import Location, Stored
from firmroll.sources.dictionaries import load_dictionary
from firmroll.sources.tables import read_table, scan_registry


def active_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active organizations used as input to a refresh."""
    active_df = profiles.filter_active_organizations(
        read_table(spark, folder, "organizations")
    )
    return active_df.select("id", "main_activity_code_id")


def open_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current entries from all four history tables."""
    current_state = profiles.get_current_state(scan_registry(spark, folder))
    return union_all(
        entries_df.select(
            F.lit(table).alias("table_name"), "organization_id", "effective_from"
        )
        for table, entries_df in current_state.histories().items()
    )


def company_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registered identifier with its padded or truncated ``ico``."""
    identifiers_df = profiles.format_identifiers(
        read_table(spark, folder, "identifier_entries")
    )
    return identifiers_df.select("organization_id", "ipo", "ico")


def address_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Format each address entry, current or historical, as a single line."""
    addresses_df = profiles.format_addresses(
        read_table(spark, folder, "address_entries")
    )
    return addresses_df.select("entry_id", "address")


def current_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each organization's latest current name, before invalid names are dropped."""
    return profiles.get_latest_name(
        profiles.filter_current_entries(read_table(spark, folder, "name_entries"))
    )


def numbered_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active organizations, with one row per current identifier."""
    current_state = profiles.get_current_state(scan_registry(spark, folder))
    organizations_df = current_state.organizations.selectExpr("id AS organization_id")
    joined_df = profiles.join_identifiers(
        organizations_df, current_state.identifier_entries
    )
    return joined_df.select("organization_id", "ico")


def organization_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each organization's sector, or null if its activity code is missing or unknown."""
    registry = scan_registry(spark, folder)
    sectors_df = profiles.lookup_sector(registry.organizations, registry.activity_codes)
    return sectors_df.select("id", "main_activity_code_id", "sector")


def organization_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attributes of each active, named organization, with or without an identifier."""
    profiles_df = profiles.build_organization_profiles(
        profiles.get_current_state(scan_registry(spark, folder))
    )
    return profiles_df.select("organization_id", *schemas.TEXT_ATTRIBUTES)


def ranked_segments(
    spark: SparkSession,
    folder: str,
    country: str = DEFAULT_COUNTRY,
    target: Location = None,
) -> DataFrame:
    """Rank the rules that meet ``min_hits`` for each stored company, keeping duplicate labels."""
    dictionary = load_dictionary(spark, folder, country)
    scored_df = tagging.count_rule_hits(
        Stored(spark, folder, target).search_texts(), dictionary
    )
    ranked_df = scored_df.withColumn(
        "ranked", tagging.rank_scores(tagging.filter_by_min_hits("scores"))
    )
    return ranked_df.selectExpr(
        "ico", "ranked.keyword AS labels", "ranked.hits AS hits"
    )


def stored_company_keywords(
    spark: SparkSession,
    folder: str,
    country: str = DEFAULT_COUNTRY,
    target: Location = None,
) -> DataFrame:
    """Compute each stored company's labels using the current dictionary."""
    dictionary = load_dictionary(spark, folder, country)
    scored_df = tagging.count_rule_hits(
        Stored(spark, folder, target).search_texts(), dictionary
    )
    return scored_df.select("ico", tagging.select_labels("scores").alias("keywords"))


def accepted_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed rows that have a key and a name, including duplicates."""
    valid_df = loading.filter_valid_rows(read_table(spark, folder, "company_feed"))
    return valid_df.select("seq", "ico", "business_name")


def winning_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid feed row for each company."""
    valid_df = loading.filter_valid_rows(read_table(spark, folder, "company_feed"))
    return deduplicate_keep_last(valid_df, ["ico"], "seq").select(
        "ico", "seq", *schemas.ATTRIBUTES
    )


def feed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid feed rows and the distinct companies among them."""
    deduplicated_df = loading.deduplicate_feed(
        read_table(spark, folder, "company_feed")
    )
    return deduplicated_df.agg(*loading.load_count_aggregates())


def staged_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keywords supplied by the feed, staged for merging into the cache."""
    return loading.stage_keywords(read_table(spark, folder, "company_feed"), "seq")
