"""Conversion of incoming company rows to slot rows, and cache synchronization."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll import schemas
from firmroll.functions.lists import array_or_empty
from firmroll.operators.keyed import (
    all_non_empty,
    deduplicate_keep_last,
    filter_required_fields,
)


def stored_companies(slot: DataFrame) -> DataFrame:
    """Return the company rows of a slot table that have a non-null ico."""
    return slot.filter("row_type = 'company' AND ico IS NOT NULL")


def filter_valid_rows(feed: DataFrame) -> DataFrame:
    """Keep the feed rows with a non-empty ico and business name."""
    return filter_required_fields(feed, "ico", "business_name")


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Keep the valid row with the highest ``seq`` per ico, with the valid row count as ``n_rows``.

    This uses an aggregation, so it also works on a stream, where it keeps one state row per ico.
    """
    latest = F.max_by(F.struct(*schemas.ATTRIBUTES, "seq"), "seq").alias("latest")
    grouped = (
        filter_valid_rows(feed).groupBy("ico").agg(latest, F.count("*").alias("n_rows"))
    )
    return grouped.select("ico", "latest.*", "n_rows")


def load_count_aggregates() -> list[Column]:
    """Return aggregates that count the valid input rows and companies of a deduplicated feed."""
    return [
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("row_count"),
        F.count(F.lit(1)).alias("company_count"),
    ]


def to_slot_rows(
    companies: DataFrame, run_time: datetime, *extra_cols: Column | str
) -> DataFrame:
    """Convert companies to slot rows, setting ``updated_at`` to the run time."""
    return companies.select(
        F.lit("company").alias("row_type"),
        "ico",
        *schemas.ATTRIBUTES,
        F.lit(run_time).alias("updated_at"),
        *extra_cols,
    )


def stage_keywords(df: DataFrame, sequence_col: str | None = None) -> DataFrame:
    """Return one non-null keyword array per ico. Pass ``sequence_col`` if ico is not unique."""
    valid_df = filter_required_fields(df, "ico")
    if sequence_col:
        valid_df = deduplicate_keep_last(valid_df, ["ico"], sequence_col)
    return valid_df.select("ico", array_or_empty("keywords").alias("keywords"))


def merge_cache(cache: DataFrame, stage: DataFrame, run_time: datetime) -> DataFrame:
    """Build cache rows for staged keys with new keywords, preserving contacts and creation time."""
    run_timestamp = F.lit(run_time)
    return stage.join(cache.drop("keywords"), "ico", "left").select(
        "ico",
        "email",
        "phone",
        "keywords",
        F.coalesce("created_at", run_timestamp).alias("created_at"),
        run_timestamp.alias("updated_at"),
    )


def has_contact() -> Column:
    """Return true if a cache row has a non-empty email or phone, whether or not it is valid."""
    return all_non_empty("email") | all_non_empty("phone")


def find_obsolete_cache_rows(cache: DataFrame, stage: DataFrame) -> DataFrame:
    """Return cache rows whose key is not staged. A refresh deletes them, including contacts."""
    return cache.join(stage, "ico", "left_anti")
