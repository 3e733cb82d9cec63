"""Streaming jobs over the company feed, whose rows may be late, duplicated or out of order.

No job uses a watermark, because every row must be processed however late it arrives. State is kept
in Spark's state store as small rows with fine-grained keys, and duplicates are pre-aggregated
before they reach it.
"""

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmroll import schemas
from firmroll.functions.lists import distinct_non_empty
from firmroll.operators import loading
from firmroll.operators.dictionary import Dictionary
from firmroll.operators.keyed import (
    all_non_empty,
    filter_required_fields,
    union_all,
    upsert,
)
from firmroll.operators.tagging import tag_rows
from firmroll.publishing.file_target import CACHE_BUCKETS, FileTarget
from firmroll.publishing.target import CACHE_TABLE, SLOT_TABLES
from firmroll.sources.buckets import BucketedTable
from firmroll.sources.scratch import materialize
from firmroll.sources.store import TableStore, Version
from firmroll.streaming.sink import write_batches

PROGRESS_TABLE = "load_progress"
TRENDS_TABLE = "segment_trends"


def start_slot_upserts(
    feed: DataFrame,
    target: FileTarget,
    slot: str,
    run_time: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each company's row with the highest ``seq`` so far, which is kept as ``last_seq``."""
    table = BucketedTable(SLOT_TABLES[slot], ["ico"])

    def upsert_batch(version: Version, latest: DataFrame) -> None:
        now = run_time or datetime.now(UTC)
        table.upsert(
            version, loading.to_slot_rows(latest, now, F.col("seq").alias("last_seq"))
        )

    target.store.create(table.name, f"{schemas.COMPANIES_SCHEMA}, last_seq bigint")
    latest = loading.deduplicate_feed(feed)
    return write_batches(
        latest, target.store, table.name, upsert_batch, "update", interval
    )


def start_keyword_upserts(
    feed: DataFrame,
    dictionary: Dictionary,
    target: FileTarget,
    run_time: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Tag each company's latest row and upsert it into the cache without losing contacts or rows."""

    def upsert_batch(version: Version, latest: DataFrame) -> None:
        staged = materialize(loading.stage_keywords(tag_rows(latest, dictionary)))
        now = run_time or datetime.now(UTC)

        def update_cache(cache: DataFrame) -> DataFrame:
            return upsert(cache, loading.merge_cache(cache, staged, now), ["ico"])

        CACHE_BUCKETS.rewrite(version, staged, update_cache)

    target.store.create(CACHE_TABLE, schemas.CACHE_SCHEMA)
    latest = loading.deduplicate_feed(feed)
    return write_batches(
        latest, target.store, CACHE_TABLE, upsert_batch, "update", interval
    )


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit the first occurrence of each distinct row in a stream.

    Spark's streaming deduplication shuffles all duplicates of a row to one task, so each Arrow
    batch is deduplicated locally first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates()


def track_progress(
    feed: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Count delivered, accepted, skipped and duplicate rows per UTC hour of ``sent_at``."""
    hour_start = F.window("sent_at", "1 hour")["start"].alias("hour_start")
    is_accepted = all_non_empty("ico", "business_name").alias("is_accepted")
    deliveries = feed.filter("sent_at IS NOT NULL").select(
        hour_start, "seq", is_accepted
    )
    # Count every delivery with a null is_accepted, and the first of each seq again with it set.
    hourly_counts = (
        union_all([deliveries.select("hour_start"), _deduplicate_stream(deliveries)])
        .groupBy("hour_start")
        .agg(
            F.count_if(F.isnull("is_accepted")).alias("n_delivered"),
            F.count_if("is_accepted").alias("n_accepted"),
            F.count_if(~F.col("is_accepted")).alias("n_skipped"),
        )
        .withColumn("n_repeats", F.expr("n_delivered - n_accepted - n_skipped"))
    )
    store.create(PROGRESS_TABLE, hourly_counts.schema)
    table = BucketedTable(PROGRESS_TABLE, ["hour_start"])
    return write_batches(
        hourly_counts, store, PROGRESS_TABLE, table.upsert, "update", interval
    )


def track_trends(
    feed: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Count distinct companies per label in 7-day sliding windows starting at each UTC midnight."""
    labelled = filter_required_fields(feed.filter("sent_at IS NOT NULL"), "ico").select(
        "ico", "sent_at", F.explode(distinct_non_empty("keywords")).alias("label")
    )
    window_start = F.window("sent_at", "7 days", "1 day")["start"].alias("window_start")
    window_counts = (
        _deduplicate_stream(labelled.select(window_start, "label", "ico"))
        .groupBy("window_start", "label")
        .agg(F.count("*").alias("n_companies"))
    )
    store.create(TRENDS_TABLE, window_counts.schema)
    table = BucketedTable(TRENDS_TABLE, ["window_start", "label"])
    return write_batches(
        window_counts, store, TRENDS_TABLE, table.upsert, "update", interval
    )
