"""Streaming jobs that process all available files and then stop.

When rerun with the same ``output``, a plan resumes from its checkpoint and reads only new files.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from firmroll import schemas
from firmroll.operators.dictionary import DEFAULT_COUNTRY
from firmroll.operators.loading import stored_companies
from firmroll.plans.common import RUN_TIME, get_or_create_target, open_output_store
from firmroll.publishing.stored_register import COMPANIES
from firmroll.publishing.target import CACHE_TABLE, SLOT_TABLES
from firmroll.sources.dictionaries import load_dictionary
from firmroll.sources.tables import read_table, scan_registry, stream_table
from firmroll.streaming import entries, feed


def stream_company_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert the feed stream into slot A, and return the slot's companies."""
    target = get_or_create_target(spark, folder, output, SLOT_TABLES["A"])
    feed_stream = stream_table(spark, folder, "company_feed")
    feed.start_slot_upserts(feed_stream, target, "A", run_time).awaitTermination()
    stored_df = stored_companies(target.read(SLOT_TABLES["A"]))
    last_seq_expr = (
        "last_seq" if "last_seq" in stored_df.columns else "bigint(NULL) AS last_seq"
    )
    return stored_df.selectExpr("ico", *schemas.ATTRIBUTES, last_seq_expr)


def stream_keyword_cache(
    spark: SparkSession,
    folder: str,
    country: str = DEFAULT_COUNTRY,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Tag the feed stream, upsert the keywords into the cache, and return the cache."""
    dictionary = load_dictionary(spark, folder, country)
    target = get_or_create_target(spark, folder, output, CACHE_TABLE)
    feed_stream = stream_table(spark, folder, "company_feed")
    feed.start_keyword_upserts(
        feed_stream, dictionary, target, run_time
    ).awaitTermination()
    return target.read(CACHE_TABLE)


def stream_load_progress(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count the delivered, accepted, skipped and duplicate feed rows per hour."""
    store = open_output_store(spark, output)
    feed.track_progress(
        stream_table(spark, folder, "company_feed"), store
    ).awaitTermination()
    return store.current().read(feed.PROGRESS_TABLE)


def stream_segment_trends(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count the companies updated by the feed per segment over a seven-day sliding window."""
    store = open_output_store(spark, output)
    feed.track_trends(
        stream_table(spark, folder, "company_feed"), store
    ).awaitTermination()
    return store.current().read(feed.TRENDS_TABLE)


def stream_company_profiles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update company profiles from streams of the four history tables."""
    store = open_output_store(spark, output)
    streams = {
        table: stream_table(spark, folder, table) for table in schemas.ENTRY_TABLES
    }
    registry = replace(scan_registry(spark, folder), **streams)
    entries.start_profile_updates(registry, store).awaitTermination()
    return store.current().read(COMPANIES.name)


def stream_filing_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sessionize activity changes into filings, so an organization is retagged once per filing."""
    store = open_output_store(spark, output)
    entries.track_filings(
        stream_table(spark, folder, "activity_entries"), store
    ).awaitTermination()
    return store.current().read(entries.FILINGS_TABLE.name)


def stream_rename_and_move(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Flag name and address changes filed within a week of each other, a sign of stale contacts."""
    store = open_output_store(spark, output)
    name_stream = stream_table(spark, folder, "name_entries")
    address_stream = stream_table(spark, folder, "address_entries")
    organizations_df = read_table(spark, folder, "organizations")
    entries.flag_rename_and_move(
        name_stream, address_stream, organizations_df, store
    ).awaitTermination()
    return store.current().read(entries.FLAGS_TABLE.name)
