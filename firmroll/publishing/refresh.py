"""Full refresh: build and tag companies, load the standby slot, publish it, clear the old slot.

A refresh can safely be interrupted at any point. Readers still see a complete snapshot, and the
next refresh needs only the stored target to recover.
"""

import logging
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from firmroll import schemas
from firmroll.concurrency import run_concurrently
from firmroll.errors import ConfigurationError, EmptyLoadError
from firmroll.operators.dictionary import DEFAULT_COUNTRY, Dictionary
from firmroll.operators.loading import (
    to_slot_rows,
    load_count_aggregates,
    stage_keywords,
    stored_companies,
)
from firmroll.operators.profiles import CURRENT_ROW_FILTERS, build_current_companies
from firmroll.operators.skew import ensure_min_parallelism
from firmroll.operators.tagging import tag_rows
from firmroll.publishing.database_stages import Stage
from firmroll.publishing.database_target import DatabaseTarget
from firmroll.publishing.file_target import FileTarget
from firmroll.publishing.target import (
    Load,
    Snapshot,
    PublishTarget,
    get_live_slot,
    get_other_slot,
)
from firmroll.register import Register
from firmroll.sources.dictionaries import load_dictionary
from firmroll.sources.extract import copy_register
from firmroll.sources.jdbc import Database
from firmroll.sources.scratch import materialize, scratch_scope
from firmroll.sources.store import TableStore
from firmroll.sources.tables import scan_registry

log = logging.getLogger(__name__)


def split_outputs(
    df: DataFrame, dictionary: Dictionary, target: PublishTarget, load: Load
) -> None:
    """Write company attributes to the slot and keywords to the staging table.

    Tagging reads back the written rows, so the load is computed once and both outputs match.
    """
    written_df = target.write_companies(load, df)
    target.write_stage(
        load, stage_keywords(tag_rows(ensure_min_parallelism(written_df), dictionary))
    )


def load_slot(
    companies: DataFrame,
    dictionary: Dictionary,
    target: PublishTarget,
    slot: str,
    run_time: datetime,
) -> Load:
    """Overwrite a slot's companies and stage their keywords.

    ``companies`` has one row per ``ico``, with its count of accepted source rows in ``n_rows``.
    """
    load = Load(slot, str(uuid4()))
    counts = Observation()
    slot_df = to_slot_rows(
        companies.observe(counts, *load_count_aggregates()), run_time
    )
    target.clear_snapshot(slot)
    split_outputs(slot_df, dictionary, target, load)
    load = replace(load, **counts.get)
    log.info(
        "loaded %d companies from %d rows into %s",
        load.company_count,
        load.row_count,
        slot,
    )
    return load


def load_standby(
    register: Register,
    dictionary: Dictionary,
    target: PublishTarget,
    run_time: datetime,
) -> Load:
    """Load the standby slot from the register (phase one). Readers are unaffected."""
    with scratch_scope(register.organizations.sparkSession):
        return _load_standby(
            build_current_companies(register), dictionary, target, run_time
        )


def _load_standby(
    companies: DataFrame,
    dictionary: Dictionary,
    target: PublishTarget,
    run_time: datetime,
) -> Load:
    target.init_snapshot_tables(run_time)
    standby_slot = get_other_slot(get_live_slot(target.meta_rows()))
    return load_slot(companies, dictionary, target, standby_slot, run_time)


def publish(
    target: PublishTarget, load: Load, run_time: datetime, allow_empty: bool = False
) -> None:
    """Publish a load as the live snapshot (phase two).

    An empty load is rejected by default because it would permanently delete all contacts.
    """
    if load.company_count == 0 and not allow_empty:
        raise EmptyLoadError(
            "the source is empty: it gives no company, so nothing was published"
        )
    target.publish_snapshot(load, run_time)
    log.info("published batch %s in %s", load.batch_id, load.slot)


def refresh_snapshot(
    register: Register,
    dictionary: Dictionary,
    target: PublishTarget,
    run_time: datetime | None = None,
    allow_empty: bool = False,
    clear_old: bool = True,
) -> Load:
    """Load and publish a snapshot, then clear the old slot unless ``clear_old`` is false."""
    run_time = run_time or datetime.now(UTC)
    load = load_standby(register, dictionary, target, run_time)
    publish(target, load, run_time, allow_empty)
    if clear_old:
        target.clear_snapshot(get_other_slot(load.slot))
    return load


def open_register(spark: SparkSession, source: str | Database) -> Register:
    """Read the register from a database, a stored import or extract, or a Parquet directory.

    For a database, active organizations and current entries are materialized to shared storage
    from a single consistent snapshot.
    """
    if isinstance(source, Database):
        return copy_register(
            spark, source, lambda _, df: materialize(df), CURRENT_ROW_FILTERS
        )
    version = TableStore(spark, source).current()
    if version.tables:
        return Register(
            **{name: version.read(name) for name in schemas.REGISTER_SCHEMAS}
        )
    return scan_registry(spark, source)


def open_target(spark: SparkSession, target: str | Database | None) -> PublishTarget:
    """Return the publish target for a database or directory."""
    if not target:
        raise ConfigurationError("the target is not set")
    target_cls = DatabaseTarget if isinstance(target, Database) else FileTarget
    return target_cls(spark, target)


def refresh(
    spark: SparkSession,
    source: str | Database,
    target: str | Database | None,
    country: str = DEFAULT_COUNTRY,
    dictionary_path: str | None = None,
    dictionaries: str | None = None,
    run_time: datetime | None = None,
    allow_empty: bool = False,
    pattern: str | None = None,
) -> Load:
    """Run the full refresh job. The source and target can each be a directory or a database.

    The dictionary is loaded from ``dictionary_path`` if given. Otherwise, ``pattern`` names the
    country's file in the ``dictionaries`` directory, which defaults to ``source`` if that is a
    directory. The dictionary is validated before anything is written to the target.
    """
    destination = open_target(spark, target)
    run_time = run_time or datetime.now(UTC)
    dictionary_dir = dictionaries or (source if isinstance(source, str) else None)
    with scratch_scope(spark):
        dictionary, companies = run_concurrently(
            spark,
            partial(
                load_dictionary,
                spark,
                dictionary_dir,
                country,
                dictionary_path,
                pattern,
            ),
            lambda: build_current_companies(open_register(spark, source)),
        )
        load = _load_standby(companies, dictionary, destination, run_time)
    publish(destination, load, run_time, allow_empty)
    destination.clear_snapshot(get_other_slot(load.slot))
    return load


def roll_out_dictionary(
    spark: SparkSession,
    target: str | Database | None,
    dictionaries: str,
    pattern: str | None = None,
    country: str = DEFAULT_COUNTRY,
    run_time: datetime | None = None,
) -> None:
    """Retag the live companies with an updated dictionary, without reading the register.

    The cache is synced to exactly their keys, preserving their contacts; neither slot changes. An
    invalid dictionary or ambiguous slot flags raise an error before anything is written.
    """
    destination = open_target(spark, target)
    with scratch_scope(spark):
        dictionary = load_dictionary(spark, dictionaries, country, pattern=pattern)
        snapshot = destination.read_active_snapshot()
        destination.sync_cache(
            _retag_companies(snapshot, dictionary),
            run_time or datetime.now(UTC),
            snapshot,
        )


def stage_rollout(
    spark: SparkSession, target: DatabaseTarget, dictionary: Dictionary
) -> Stage:
    """Stage a dictionary rollout. It takes effect only when ``target.finish_sync`` is called."""
    with scratch_scope(spark):
        snapshot = target.read_active_snapshot()
        return target.stage_sync(_retag_companies(snapshot, dictionary), snapshot)


def _retag_companies(snapshot: Snapshot, dictionary: Dictionary) -> DataFrame:
    return stage_keywords(
        tag_rows(
            ensure_min_parallelism(stored_companies(snapshot.companies)), dictionary
        )
    )
