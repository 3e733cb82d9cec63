"""Loading, publishing and reading snapshots."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll import schemas
from firmroll.operators.dictionary import DEFAULT_COUNTRY, Dictionary
from firmroll.operators.keyed import union_all
from firmroll.operators.loading import (
    deduplicate_feed,
    stage_keywords,
    stored_companies,
)
from firmroll.operators.segments import compute_sizes_and_term_usage
from firmroll.operators.skew import ensure_min_parallelism
from firmroll.plans.common import (
    RUN_TIME,
    get_or_create_target,
    open_output_store,
    tag_current_companies,
)
from firmroll.publishing.bulk_package import read_package, write_package
from firmroll.publishing.file_target import FileTarget
from firmroll.publishing.incremental import ingest_new_files
from firmroll.publishing.refresh import (
    load_slot,
    load_standby,
    refresh,
    refresh_snapshot,
)
from firmroll.publishing.target import (
    CACHE_TABLE,
    SLOT_TABLES,
    STAGE_TABLE,
    TARGET_TABLES,
    Snapshot,
    PublishTarget,
)
from firmroll.sources.dictionaries import load_dictionary
from firmroll.sources.scratch import resolve_output_path
from firmroll.sources.tables import read_table, scan_registry


def snapshot_refresh(
    spark: SparkSession,
    folder: str,
    country: str = DEFAULT_COUNTRY,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    allow_empty: bool = False,
) -> DataFrame:
    """Refresh a copy of the exported slots and cache, and return the published snapshot."""
    target = get_or_create_target(
        spark, folder, output, *TARGET_TABLES, standby_rows=False
    )
    root = target.store.root
    refresh(spark, folder, root, country, run_time=run_time, allow_empty=allow_empty)
    cache_columns = ("keywords", "email", "phone", "created_at", "updated_at")
    snapshot_df = target.read_active_snapshot().served()
    return snapshot_df.select(
        "ico", *schemas.ATTRIBUTES, *cache_columns, "slot", "row_count", "batch_id"
    )


def snapshot_first_load(
    spark: SparkSession,
    folder: str,
    country: str = DEFAULT_COUNTRY,
    output: str | None = None,
    setup_time: datetime = RUN_TIME - timedelta(days=1),
    run_time: datetime = RUN_TIME,
    allow_empty: bool = False,
) -> DataFrame:
    """Initialize and refresh a new target, and return the status of both slots after each phase."""
    root = resolve_output_path(spark, output)
    target = FileTarget(spark, root)
    target.init_snapshot_tables(setup_time)
    setup_status_df = target.status().select(F.lit("setup").alias("phase"), "*")
    refresh(spark, folder, root, country, run_time=run_time, allow_empty=allow_empty)
    return setup_status_df.unionByName(
        target.status().withColumn("phase", F.lit("loaded"))
    )


def snapshot_refresh_restart(
    spark: SparkSession,
    folder: str,
    country: str = DEFAULT_COUNTRY,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Simulate failure recovery on a copy of the target, and return the snapshot after each run.

    Of three daily runs, the first stops before publishing, the second stops before clearing the
    old slot, and the third completes. Each reopens the target with no in-memory state from the
    previous run.
    """
    root = get_or_create_target(spark, folder, None, *TARGET_TABLES).store.root
    registry = scan_registry(spark, folder)
    dictionary = load_dictionary(spark, folder, country)
    attempts = (
        load_standby,
        partial(refresh_snapshot, allow_empty=True, clear_old=False),
        partial(refresh_snapshot, allow_empty=True),
    )
    snapshot_dfs = []
    for day_offset, run_attempt in enumerate(attempts):
        target = FileTarget(spark, root)
        run_attempt(registry, dictionary, target, run_time + timedelta(days=day_offset))
        snapshot_dfs.append(
            target.read_active_snapshot()
            .served()
            .withColumn("attempt", F.lit(day_offset + 1))
        )
    cache_columns = ("email", "phone", "keywords", "created_at", "updated_at")
    return union_all(snapshot_dfs).select(
        "attempt", "ico", "slot", "business_name", *cache_columns
    )


def snapshot_incremental_refresh(
    spark: SparkSession,
    folder: str,
    country: str = DEFAULT_COUNTRY,
    output: str | None = None,
    base_time: datetime = datetime(2025, 1, 1, tzinfo=UTC),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Update the stored, tagged companies from the registry files added since the last run.

    A new ``output`` is bootstrapped with a baseline of the rows written before ``base_time``.
    """
    dictionary = load_dictionary(spark, folder, country)
    companies_df = ingest_new_files(
        open_output_store(spark, output), folder, dictionary, run_time, base_time
    )
    return companies_df.select(
        "ico", *schemas.TEXT_ATTRIBUTES, "keywords", "changed_at"
    )


def bulk_load_package(
    spark: SparkSession,
    folder: str,
    country: str = DEFAULT_COUNTRY,
    output: str | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Export a refresh as bulk-load files and a psql script; return each company's COPY lines."""
    package_path = resolve_output_path(spark, output)
    write_package(
        tag_current_companies(spark, folder, country),
        package_path,
        allow_empty=allow_empty,
    )
    return read_package(spark, package_path)


def standby_load(
    spark: SparkSession,
    folder: str,
    country: str = DEFAULT_COUNTRY,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the feed into slot B and keyword staging, and return their join with the load counts."""
    dictionary = load_dictionary(spark, folder, country)
    meta_df = read_table(spark, folder, SLOT_TABLES["B"]).filter("row_type = 'meta'")
    target = FileTarget(spark, resolve_output_path(spark, output)).adopt(
        {SLOT_TABLES["B"]: meta_df}
    )
    companies_df = deduplicate_feed(read_table(spark, folder, "company_feed"))
    load_result = load_slot(companies_df, dictionary, target, "B", run_time)
    loaded_df = target.read(SLOT_TABLES["B"]).join(target.read(STAGE_TABLE), "ico")
    return loaded_df.drop("updated_at").withColumns(
        {
            "row_count": F.lit(load_result.row_count).cast("bigint"),
            "company_count": F.lit(load_result.company_count).cast("bigint"),
        }
    )


def cache_sync(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync the cache with the keywords supplied by the feed, deleting companies not in the feed."""
    target = get_or_create_target(spark, folder, output, CACHE_TABLE)
    target.sync_cache(
        stage_keywords(read_table(spark, folder, "company_feed"), "seq"), run_time
    )
    return target.read(CACHE_TABLE)


def company_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert the feed into slot A without deleting rows, and return the slot's companies."""
    target = get_or_create_target(spark, folder, output, SLOT_TABLES["A"])
    companies_df = deduplicate_feed(read_table(spark, folder, "company_feed"))
    target.upsert_companies("A", companies_df, run_time)
    stored_df = stored_companies(target.read(SLOT_TABLES["A"]))
    return stored_df.select("ico", *schemas.ATTRIBUTES, "updated_at")


def live_snapshot_read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the companies in the active exported slot, with their contacts and labels."""
    slot_dfs = {
        slot: read_table(spark, folder, table) for slot, table in SLOT_TABLES.items()
    }
    snapshot = Snapshot.of_tables(slot_dfs, read_table(spark, folder, CACHE_TABLE))
    return snapshot.served().drop("created_at", "updated_at", "row_count")


def live_segment_report(
    spark: SparkSession,
    folder: str,
    country: str = DEFAULT_COUNTRY,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    allow_empty: bool = False,
) -> DataFrame:
    """Refresh a target; report the active slot's segment sizes and term usage before and after."""
    dictionary = load_dictionary(spark, folder, country)
    target = get_or_create_target(
        spark, folder, output, *TARGET_TABLES, standby_rows=False
    )
    before_df = _build_live_segment_report(target, dictionary, "before")
    refresh_snapshot(
        scan_registry(spark, folder), dictionary, target, run_time, allow_empty
    )
    return before_df.unionByName(
        _build_live_segment_report(target, dictionary, "after")
    )


def _build_live_segment_report(
    target: PublishTarget, dictionary: Dictionary, phase: str
) -> DataFrame:
    snapshot = target.read_active_snapshot()
    report_df = compute_sizes_and_term_usage(
        ensure_min_parallelism(stored_companies(snapshot.companies)),
        snapshot.cache,
        dictionary,
    )
    leading_columns = [
        F.lit(phase).alias("phase"),
        "label",
        F.lit(snapshot.slot).alias("slot"),
    ]
    return report_df.select(*leading_columns, *report_df.drop("label").columns)
