"""Publish target backed by a relational database, where applications read and edit contacts."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, fields
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmroll import schemas
from firmroll.concurrency import run_concurrently
from firmroll.errors import WriteConflictError
from firmroll.publishing import statements
from firmroll.publishing.database_stages import (
    COMPANIES,
    KEYWORDS,
    LIST_TABLE,
    MERGED_TABLE,
    Stage,
    StagingTables,
)
from firmroll.publishing.statements import IS_COMPANY, IS_META
from firmroll.publishing.target import (
    CACHE_TABLE,
    SLOT_TABLES,
    Load,
    MetaRows,
    SlotMeta,
    Snapshot,
    PublishTarget,
    is_live,
    get_live_slot,
    get_other_slot,
    ensure_slot_not_live,
)
from firmroll.sources.extract import shared_snapshot, supports_shared_snapshots
from firmroll.sources.jdbc import Database, Transaction
from firmroll.sources.scratch import Scratch, materialize
from firmroll.sources.splits import build_text_predicates

MAX_ATTEMPTS = 3

_TABLE_SCHEMAS = {
    **dict.fromkeys(SLOT_TABLES.values(), schemas.SLOT_SCHEMA),
    CACHE_TABLE: schemas.CACHE_SCHEMA,
    LIST_TABLE: schemas.OPEN_STAGES_SCHEMA,
    MERGED_TABLE: schemas.MERGED_STAGES_SCHEMA,
}


class DatabaseTarget(PublishTarget):
    """Manages two slot tables with one metadata row each, a cache table and per-run stages.

    Spark tasks write only to their run's staging table. Slots, cache and flags change only in
    transactions that first lock both metadata rows and then validate their stage. Concurrent runs
    are therefore either serialized or rejected atomically with ``WriteConflictError``.
    """

    def __init__(self, spark: SparkSession, database: Database):
        self.stages = StagingTables(spark, database)
        self._spark = spark
        self._database = database
        self._dialect = statements.get_dialect(database)
        self._now = self._dialect.time_parameter()
        self._slots = {slot: database.table(name) for slot, name in SLOT_TABLES.items()}
        self._cache = database.table(CACHE_TABLE)

    def create_tables(self) -> None:
        """Create any missing tables, along with the indexes that merges need."""
        with self._database.transaction(self._spark) as tx:
            for name, schema in _TABLE_SCHEMAS.items():
                table = self._database.table(name)
                if tx.has_table(table):
                    continue
                if name == CACHE_TABLE:
                    tx.execute(self._dialect.create_cache(table))
                    continue
                tx.execute(self._dialect.create_table(table, schema))
                key = (
                    "stage_id"
                    if name in (LIST_TABLE, MERGED_TABLE)
                    else "row_type, ico"
                )
                tx.execute(statements.create_index(table, key))

    def init_snapshot_tables(self, run_time: datetime) -> None:
        self.create_tables()
        if all(self.meta_rows().values()):
            return
        with self._database.transaction(self._spark) as tx:
            # A missing row cannot be locked, so lock a table to stop two runs both inserting it.
            tx.execute(statements.lock_table(self._cache))
            for slot, rows in self._meta_rows(tx).items():
                if not rows:
                    tx.execute(
                        f"INSERT INTO {self._slots[slot]} (row_type) VALUES ('meta')"
                    )
                    self._set_meta(tx, slot, vars(SlotMeta.initial(slot, run_time)))

    def meta_rows(self) -> MetaRows:
        with self._database.transaction(self._spark) as tx:
            return self._meta_rows(tx)

    def clear_snapshot(self, slot: str) -> None:
        with self._exclusive() as tx:
            self._clear(tx, slot, None)

    def write_companies(self, load: Load, rows: DataFrame) -> DataFrame:
        """Load the slot through a staging table, so a straggler task can never write to it."""
        rows = materialize(rows)
        company_stage = self.stages.fill(self.stages.open(COMPANIES), rows)
        self.stages.open(KEYWORDS, load.batch_id)
        with (
            self.stages.abandoned_on(Exception, load.batch_id),
            self.stages.abandoned_on(Exception, company_stage.stage_id),
            self._merging(company_stage.stage_id, COMPANIES) as (tx, stage),
        ):
            self._clear(tx, load.slot, load.batch_id)
            slot_table = self._slots[load.slot]
            staging_table = self.stages.table(stage)
            tx.execute(
                statements.insert_companies(slot_table, staging_table, "updated_at")
            )
        return rows

    def write_stage(self, load: Load, keywords: DataFrame) -> None:
        with self._database.transaction(self._spark) as tx:
            stage = self.stages.find(tx, load.batch_id)
        self._fill(stage, self._dialect.encode(keywords))

    def publish_snapshot(self, load: Load, run_time: datetime) -> None:
        old_slot = get_other_slot(load.slot)
        with self._merging(load.batch_id, KEYWORDS) as (tx, stage):
            stored_count = tx.count(f"{self._slots[load.slot]} WHERE {IS_COMPANY}")
            is_complete = stage.n_rows == stored_count == load.company_count
            if not (
                is_complete
                and stage.slot == load.slot
                and is_live(self._meta_rows(tx), old_slot)
            ):
                raise WriteConflictError(
                    f"load {load.batch_id} is no longer on standby"
                )
            self._set_meta(tx, load.slot, vars(SlotMeta.published(load, run_time)))
            self._set_meta(tx, old_slot, {"is_active": False, "updated_at": run_time})
            self._merge_cache(tx, stage, run_time)

    def stage_upsert(self, companies: DataFrame) -> Stage:
        """Stage companies, one row per ``ico``, for ``finish_upsert``. Readers are unaffected."""
        self.create_tables()
        df = companies.select(
            F.lit("company").alias("row_type"), "ico", *schemas.ATTRIBUTES
        )
        return self._fill(self.stages.open(COMPANIES), df)

    def finish_upsert(
        self, stage_id: str, run_time: datetime, slot: str | None = None
    ) -> None:
        """Upsert staged companies into a slot, by default the one that is live at merge time."""
        with self._merging(stage_id, COMPANIES) as (tx, stage):
            table = self._slots[slot or get_live_slot(self._meta_rows(tx))]
            statement = statements.upsert_companies(
                table, self.stages.table(stage), self._now
            )
            _execute_with_run_time(tx, statement, run_time)

    def upsert_companies(
        self, slot: str, companies: DataFrame, run_time: datetime
    ) -> None:
        stage_id = self.stage_upsert(companies).stage_id
        with self.stages.abandoned_on(Exception, stage_id):
            self.finish_upsert(stage_id, run_time, slot)

    def stage_sync(
        self, keywords: DataFrame, snapshot: Snapshot | None = None
    ) -> Stage:
        """Stage keywords for ``finish_sync``. Pass ``snapshot`` if they were derived from it."""
        self.create_tables()
        based_on = (
            _publication_token(snapshot.slot, snapshot.meta) if snapshot else None
        )
        stage = self.stages.open(KEYWORDS, based_on=based_on)
        return self._fill(stage, self._dialect.encode(keywords))

    def finish_sync(self, stage_id: str, run_time: datetime) -> None:
        """Sync the cache so it contains exactly the staged keys and keywords.

        Keywords derived from the live slot are rejected if it has since been replaced or has gained
        companies, because the merge would delete those companies' contacts.
        """
        with self._merging(stage_id, KEYWORDS) as (tx, stage):
            if stage.based_on and not self._covers_live_slot(tx, stage):
                raise WriteConflictError(
                    f"the live slot has changed since stage {stage_id}"
                )
            self._merge_cache(tx, stage, run_time)

    def sync_cache(
        self, keywords: DataFrame, run_time: datetime, snapshot: Snapshot | None = None
    ) -> None:
        stage_id = self.stage_sync(keywords, snapshot).stage_id
        with self.stages.abandoned_on(Exception, stage_id):
            self.finish_sync(stage_id, run_time)

    def read(self, table: str) -> DataFrame:
        """Lazily read the cache or a slot, live or not. Rows reflect the state at fetch time."""
        fetch = partial(self._database.fetch, self._spark)
        db_table = self._database.table(table)
        # row_type is the leading column of a slot's index.
        row_filter = "1 = 1" if table == CACHE_TABLE else IS_COMPANY
        predicates = build_text_predicates(
            fetch, db_table, "ico", self._database.connections, row_filter
        )
        df = self._database.read(self._spark, db_table, predicates)
        df = df.select(*StructType.fromDDL(_TABLE_SCHEMAS[table]).names)
        return self._dialect.decode(df) if table == CACHE_TABLE else df

    def read_active_snapshot(self) -> Snapshot:
        """Read the live slot and cache, with no refresh, rollout or upsert partially visible.

        Tasks share one database snapshot where supported. Otherwise, the read is retried if a stage
        was merged while it was in progress.
        """
        for _ in range(MAX_ATTEMPTS):
            _, meta_rows = initial_state = self._progress()
            if supports_shared_snapshots(self._database):
                with shared_snapshot(self._spark, self._database) as snapshot_db:
                    if self._progress() == initial_state:
                        return DatabaseTarget(self._spark, snapshot_db)._copy_live(
                            meta_rows
                        )
            else:
                snapshot = self._copy_live(meta_rows)
                if self._progress() == initial_state:
                    return snapshot
        raise WriteConflictError("the target kept changing while it was read")

    def _progress(self) -> tuple[int, MetaRows]:
        """Return the merge count and slot metadata, used to detect concurrent commits."""
        with self._database.transaction(self._spark) as tx:
            return self.stages.n_merged(tx), self._meta_rows(tx)

    def _copy_live(self, meta_rows: MetaRows) -> Snapshot:
        slot = get_live_slot(meta_rows)
        companies, cache = run_concurrently(
            self._spark,
            partial(materialize, self.read(SLOT_TABLES[slot]).filter(IS_COMPANY)),
            partial(materialize, self.read(CACHE_TABLE)),
        )
        return Snapshot(slot, meta_rows[slot][0], companies, cache)

    @contextmanager
    def _exclusive(self) -> Iterator[Transaction]:
        """Open a transaction that locks both metadata rows, in a fixed order to avoid deadlocks."""
        with self._database.transaction(self._spark) as tx:
            for table in self._slots.values():
                tx.execute(statements.lock_meta_row(table))
            yield tx

    @contextmanager
    def _merging(self, stage_id: str, kind: str) -> Iterator[tuple[Transaction, Stage]]:
        """Open an exclusive transaction to merge a complete stage, then drop the stage.

        The stage is also dropped on a write conflict. After any other failure it is kept for retry.
        """
        with (
            self.stages.abandoned_on(WriteConflictError, stage_id),
            self._exclusive() as tx,
        ):
            yield tx, self.stages.take(tx, stage_id, kind)
        self.stages.abandon(stage_id)

    def _fill(self, stage: Stage, df: DataFrame) -> Stage:
        with (
            Scratch(self._spark) as scratch,
            self.stages.abandoned_on(Exception, stage.stage_id),
        ):
            return self.stages.fill(stage, scratch.materialize(df))

    def _clear(self, tx: Transaction, slot: str, next_batch_id: str | None) -> None:
        ensure_slot_not_live(self._meta_rows(tx), slot)
        self.stages.assign_slot(tx, slot, next_batch_id)
        tx.execute(f"DELETE FROM {self._slots[slot]} WHERE {IS_COMPANY}")

    def _covers_live_slot(self, tx: Transaction, stage: Stage) -> bool:
        meta_rows = self._meta_rows(tx)
        slot = get_live_slot(meta_rows)
        unstaged = statements.unstaged_companies(
            self._slots[slot], self.stages.table(stage)
        )
        return stage.based_on == _publication_token(
            slot, *meta_rows[slot]
        ) and not tx.count(unstaged)

    def _merge_cache(self, tx: Transaction, stage: Stage, run_time: datetime) -> None:
        for statement in statements.merge_cache(
            self._cache, self.stages.table(stage), self._now
        ):
            _execute_with_run_time(tx, statement, run_time)

    def _meta_rows(self, tx: Transaction) -> MetaRows:
        columns = ", ".join(field.name for field in fields(SlotMeta))
        query = " UNION ALL ".join(
            f"SELECT '{slot}', {columns} FROM {table} WHERE {IS_META}"
            for slot, table in self._slots.items()
        )
        rows = tx.fetch(query, limit=None)
        return {
            slot: [SlotMeta(*row) for s, *row in rows if s == slot]
            for slot in self._slots
        }

    def _set_meta(self, tx: Transaction, slot: str, values: dict) -> None:
        assignments = ", ".join(f"{name} = ?" for name in values)
        statement = f"UPDATE {self._slots[slot]} SET {assignments} WHERE {IS_META}"
        tx.execute(statement, *values.values())


def _publication_token(slot: str, meta: SlotMeta) -> str:
    """Return a version token that changes with every refresh."""
    return " ".join(map(str, (slot, *astuple(meta))))


def _execute_with_run_time(tx: Transaction, statement: str, run_time: datetime) -> None:
    """Execute a statement with ``run_time`` bound to every placeholder."""
    tx.execute(statement, *[run_time] * statement.count("?"))
