"""Publish target backed by a directory of Parquet tables."""

from collections.abc import Callable, Mapping
from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll import schemas
from firmroll.concurrency import retry_on_conflict, run_concurrently
from firmroll.errors import SlotStateError, WriteConflictError
from firmroll.operators.keyed import union_all, upsert
from firmroll.operators.loading import to_slot_rows, merge_cache
from firmroll.publishing.target import (
    CACHE_TABLE,
    SLOT_TABLES,
    STAGE_TABLE,
    Load,
    MetaRows,
    SlotMeta,
    Snapshot,
    PublishTarget,
    is_live,
    get_live_slot,
    get_other_slot,
    read_meta_rows,
    ensure_slot_not_live,
    ensure_live_slot_unchanged,
)
from firmroll.sources.buckets import BucketedTable
from firmroll.sources.store import TableStore, Version

CACHE_BUCKETS = BucketedTable(CACHE_TABLE, ["ico"])

_META_COLUMNS = ("is_active", "batch_id", "loaded_at", "row_count")
_TIMES = ("loaded_at", "updated_at")


def _get_meta(version: Version) -> MetaRows:
    def decode(row: dict) -> SlotMeta:
        timestamps = {
            name: row[name] and datetime.fromisoformat(row[name]) for name in _TIMES
        }
        return SlotMeta(**(row | timestamps))

    return {
        slot: list(map(decode, rows))
        for slot, rows in version.notes.get("meta", {}).items()
    }


def _set_meta(version: Version, slot: str, *rows: SlotMeta) -> None:
    def encode(row: dict) -> dict:
        return row | {name: row[name] and row[name].isoformat() for name in _TIMES}

    version.notes.setdefault("meta", {})[slot] = [encode(asdict(row)) for row in rows]


def _get_pending_batches(version: Version) -> dict[str, str]:
    """Return the mapping from each unpublished table to the ID of the batch that wrote it."""
    return version.notes.setdefault("pending", {})


class FileTarget(PublishTarget):
    """Stores the slot, cache and staging tables in a single ``TableStore``.

    Both metadata rows are kept in the store's version file, so swapping slots and replacing the
    cache is one atomic commit, and looking up the live slot needs no Spark job.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)

    def adopt(
        self, tables: Mapping[str, DataFrame], standby_rows: bool = True
    ) -> "FileTarget":
        """Import exported slot tables, including their metadata rows, and a cache, keyed by name.

        Tables that already exist in the target are skipped. If ``standby_rows`` is false, only the
        standby slot's metadata is imported, since the next refresh would clear its rows anyway.
        """

        def copy_tables(version: Version) -> None:
            def copy_slot(slot: str) -> None:
                name = SLOT_TABLES[slot]
                if standby_rows or not is_live(
                    _get_meta(version), get_other_slot(slot)
                ):
                    companies = tables[name].filter("row_type = 'company'")
                    version.replace(name, companies.drop(*_META_COLUMNS))
                else:
                    version.clear(name, schemas.COMPANIES_SCHEMA)

            def copy_meta() -> None:
                for slot, rows in (read_meta_rows(slots) if slots else {}).items():
                    _set_meta(version, slot, *rows)

            missing = {
                name: df for name, df in tables.items() if name not in version.tables
            }
            slots = {
                slot: missing[name]
                for slot, name in SLOT_TABLES.items()
                if name in missing
            }
            copy_tasks = [partial(copy_slot, slot) for slot in slots]
            if CACHE_TABLE in missing:
                copy_tasks.append(
                    partial(version.replace, CACHE_TABLE, missing[CACHE_TABLE])
                )
            if standby_rows:
                copy_tasks.append(copy_meta)
            else:
                copy_meta()
            run_concurrently(self.store.spark, *copy_tasks)

        self._update(copy_tables)
        return self

    def init_snapshot_tables(self, run_time: datetime) -> None:
        def create_missing(version: Version) -> None:
            version.create(CACHE_TABLE, schemas.CACHE_SCHEMA)
            for slot, table in SLOT_TABLES.items():
                version.create(table, schemas.COMPANIES_SCHEMA)
                if not _get_meta(version).get(slot):
                    _set_meta(version, slot, SlotMeta.initial(slot, run_time))

        self._update(create_missing)

    def meta_rows(self) -> MetaRows:
        return _get_meta(self.store.current())

    def clear_snapshot(self, slot: str) -> None:
        def clear_slot(version: Version) -> None:
            ensure_slot_not_live(_get_meta(version), slot)
            version.clear(SLOT_TABLES[slot], schemas.COMPANIES_SCHEMA)
            _get_pending_batches(version).pop(SLOT_TABLES[slot], None)

        self._update(clear_slot)

    def write_companies(self, load: Load, rows: DataFrame) -> DataFrame:
        return self._write_pending(load, SLOT_TABLES[load.slot], rows)

    def write_stage(self, load: Load, keywords: DataFrame) -> None:
        self._write_pending(load, STAGE_TABLE, keywords)

    def publish_snapshot(self, load: Load, run_time: datetime) -> None:
        """Swap the slots and merge the staged keywords into the cache.

        The cache is read at publish time to preserve contacts edited during the load. The merge is
        retried if they are edited while it runs.
        """

        def swap_slots(version: Version) -> None:
            meta_rows = _get_meta(version)
            old_slot = get_live_slot(meta_rows)
            expected = dict.fromkeys(
                [SLOT_TABLES[get_other_slot(old_slot)], STAGE_TABLE], load.batch_id
            )
            if _get_pending_batches(version) != expected:
                raise WriteConflictError(
                    f"load {load.batch_id} is no longer on standby"
                )
            keywords = self.store.read(version.tables.pop(STAGE_TABLE))
            version.replace(
                CACHE_TABLE, merge_cache(version.read(CACHE_TABLE), keywords, run_time)
            )
            _get_pending_batches(version).clear()
            _set_meta(version, load.slot, SlotMeta.published(load, run_time))
            _set_meta(version, old_slot, meta_rows[old_slot][0].retired(run_time))

        self._update(swap_slots)

    def read_active_snapshot(self) -> Snapshot:
        version = self.store.current()
        meta_rows = _get_meta(version)
        slot = get_live_slot(meta_rows)
        companies = version.read(SLOT_TABLES[slot])
        cache = version.read(CACHE_TABLE)
        return Snapshot(slot, meta_rows[slot][0], companies, cache)

    def read(self, table: str) -> DataFrame:
        """Read the current version of a table, whether or not it is live."""
        return self.store.current().read(table)

    def status(self) -> DataFrame:
        """Return each metadata row with its slot's company count and the cache size."""
        version = self.store.current()
        if not any(_get_meta(version).values()):
            raise SlotStateError(f"no target has been set up in {self.store.root}")
        label_count = F.coalesce(F.sum(F.size("keywords")), F.lit(0))
        cache_size = F.struct(
            F.count("*").alias("cache_rows"), label_count.alias("cached_labels")
        )
        cache_df = version.read(CACHE_TABLE).agg(cache_size)
        slots_df = union_all(
            version.read(SLOT_TABLES[slot]).select(
                F.lit(slot).alias("slot"),
                F.lit(meta.is_active).cast("boolean").alias("is_active"),
                F.lit(meta.batch_id).cast("string").alias("batch_id"),
                F.lit(meta.loaded_at).cast("timestamp").alias("loaded_at"),
                F.lit(meta.updated_at).cast("timestamp").alias("updated_at"),
                F.lit(meta.row_count).cast("bigint").alias("row_count"),
                F.count("*").alias("stored_companies"),
            )
            for slot, rows in _get_meta(version).items()
            for meta in rows
        )
        return slots_df.withColumn("cache", cache_df.scalar()).select(
            *slots_df.columns, "cache.*"
        )

    def upsert_companies(
        self, slot: str, companies: DataFrame, run_time: datetime
    ) -> None:
        name = SLOT_TABLES[slot]
        updates = to_slot_rows(companies, run_time)

        def apply_upsert(version: Version) -> None:
            version.replace(name, upsert(version.read(name), updates, ["ico"]))

        self._update(apply_upsert)

    def sync_cache(
        self, keywords: DataFrame, run_time: datetime, snapshot: Snapshot | None = None
    ) -> None:
        def merge_keywords(version: Version) -> None:
            ensure_live_slot_unchanged(_get_meta(version), snapshot)
            version.replace(
                CACHE_TABLE, merge_cache(version.read(CACHE_TABLE), keywords, run_time)
            )

        self._update(merge_keywords)

    def edit_contacts(self, updates: DataFrame) -> None:
        """Update ``email`` and ``phone`` for cached companies. Safe to call at any time.

        ``updates`` must have one row per ``ico``.
        """
        contacts = updates.select("ico", "email", "phone")

        def update_contacts(cache: DataFrame) -> DataFrame:
            updated_df = (
                cache.drop("email", "phone")
                .join(contacts, "ico")
                .select(*cache.columns)
            )
            return upsert(cache, updated_df, ["ico"])

        self._update(
            lambda version: CACHE_BUCKETS.rewrite(version, contacts, update_contacts)
        )

    def _update(self, update_fn: Callable[[Version], None]) -> Version:
        """Commit an update, retrying on conflict since users and streams also write here."""
        return retry_on_conflict(self.store.update, update_fn)

    def _write_pending(self, load: Load, name: str, rows: DataFrame) -> DataFrame:
        table = self.store.write(rows)

        def register_table(version: Version) -> None:
            ensure_slot_not_live(_get_meta(version), load.slot)
            version.tables[name] = table
            _get_pending_batches(version)[name] = load.batch_id

        return self._update(register_table).read(name)
