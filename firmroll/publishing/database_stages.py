"""Staging tables that runs load before merging their rows into a target database.

Spark tasks write over multiple connections, so a stage cannot be a temporary table. Each run gets
its own regular table instead, which no other run references. A tracking table records which stages
are complete and ready to merge, and which were left behind by interrupted runs. A merge log gains
a row in every merge transaction. It lets a run that lost its connection check whether its merge
committed, and lets a reader detect merges that committed during its read.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, fields, replace
from datetime import UTC, datetime
from functools import partial
from uuid import UUID, uuid4

from pyspark.sql import DataFrame, SparkSession

from firmroll import schemas
from firmroll.errors import AlreadyMergedError, WriteConflictError
from firmroll.publishing import statements
from firmroll.publishing.target import STAGE_TABLE
from firmroll.sources.jdbc import Database, Transaction
from firmroll.sources.scratch import Scratch
from firmroll.sources.splits import build_text_predicates

LIST_TABLE = "open_stages"
MERGED_TABLE = "merged_stages"
KEYWORDS, COMPANIES = STAGE_TABLE, "company_stage"
MAX_ATTEMPTS = 3
# PostgreSQL truncates identifiers to 63 bytes. Leave room for the stage ID and the index suffix.
MAX_STEM_BYTES = 26

_STAGE_SCHEMAS = {KEYWORDS: schemas.STAGE_SCHEMA, COMPANIES: schemas.COMPANIES_SCHEMA}


@dataclass(frozen=True)
class Stage:
    """Metadata for one run's ``KEYWORDS`` or ``COMPANIES`` staging table.

    ``n_rows`` is set once the stage is fully loaded and cleared when it is merged. For a refresh,
    ``slot`` is the standby slot that holds its companies. For a rollout, ``based_on`` identifies
    the published snapshot that was tagged.
    """

    stage_id: str
    kind: str
    opened_at: datetime
    n_rows: int | None = None
    slot: str | None = None
    based_on: str | None = None


class StagingTables:
    """Manages a database's staging tables. Methods that take ``tx`` run in that transaction."""

    def __init__(self, spark: SparkSession, database: Database):
        self._spark = spark
        self._database = database
        self._dialect = statements.get_dialect(database)
        self._list = database.table(LIST_TABLE)
        self._merged = database.table(MERGED_TABLE)

    def table(self, stage: Stage) -> str:
        schema, dot, name = self._database.table(stage.kind).rpartition(".")
        stem = name.encode()[:MAX_STEM_BYTES].decode(errors="ignore")
        return f"{schema}{dot}{stem}_{UUID(stage.stage_id).hex}"

    def n_merged(self, tx: Transaction) -> int:
        """Return the total number of stages merged so far."""
        return tx.count(self._merged) if tx.has_table(self._merged) else 0

    def listed(self) -> list[Stage]:
        """Return all existing stages, oldest first."""
        with self._database.transaction(self._spark) as tx:
            return self._select(tx, "1 = 1") if tx.has_table(self._list) else []

    def find(self, tx: Transaction, stage_id: str) -> Stage:
        """Return a stage's current metadata, or raise ``WriteConflictError`` if it is missing."""
        matches = self._select(tx, "stage_id = ?", stage_id)
        if not matches:
            raise WriteConflictError(f"stage {stage_id} has been merged or abandoned")
        return matches[0]

    def open(
        self, kind: str, stage_id: str | None = None, based_on: str | None = None
    ) -> Stage:
        """Create an empty stage, which cannot be merged until it has been loaded."""
        stage = Stage(
            stage_id or str(uuid4()), kind, datetime.now(UTC), based_on=based_on
        )
        record = {
            name: value for name, value in vars(stage).items() if value is not None
        }
        values_clause = f"({', '.join(record)}) VALUES ({', '.join('?' * len(record))})"
        with self._database.transaction(self._spark) as tx:
            tx.execute(
                self._dialect.create_table(self.table(stage), _STAGE_SCHEMAS[kind])
            )
            tx.execute(f"INSERT INTO {self._list} {values_clause}", *record.values())
        return stage

    def fill(self, stage: Stage, df: DataFrame) -> Stage:
        """Insert materialized rows with unique keys and mark the stage as complete.

        The stage is dropped if the load fails.
        """
        table = self.table(stage)
        with self.abandoned_on(Exception, stage.stage_id):
            n_rows = self._insert_once(table, df)
            with self._database.transaction(self._spark) as tx:
                tx.execute(statements.create_index(table, "ico"))
                if self._dialect.needs_analyze:
                    tx.execute(f"ANALYZE {table}")
                self._set(tx, stage.stage_id, "n_rows = ?", n_rows)
        return replace(stage, n_rows=n_rows)

    def take(self, tx: Transaction, stage_id: str, kind: str) -> Stage:
        """Validate a stage's kind and row count, then mark it as merged.

        This guards the merge in the same transaction, which deletes rows missing from the stage.
        """
        # Lock the tracking row first with a no-op update, so a concurrent drop blocks.
        self._set(tx, stage_id, "n_rows = n_rows")
        if tx.count(f"{self._merged} WHERE stage_id = ?", stage_id):
            raise AlreadyMergedError(f"stage {stage_id} has been merged already")
        stage = self.find(tx, stage_id)
        if stage.kind != kind or tx.count(self.table(stage)) != stage.n_rows:
            raise WriteConflictError(f"stage {stage_id} is not a complete {kind}")
        self._set(tx, stage_id, "n_rows = NULL")
        record = stage_id, kind, stage.n_rows, datetime.now(UTC)
        tx.execute(f"INSERT INTO {self._merged} VALUES (?, ?, ?, ?)", *record)
        return stage

    def assign_slot(self, tx: Transaction, slot: str, stage_id: str | None) -> None:
        """Record which stage owns a slot, so earlier loads into that slot cannot be published."""
        tx.execute(f"UPDATE {self._list} SET slot = NULL WHERE slot = ?", slot)
        if stage_id:
            self._set(tx, stage_id, "slot = ?", slot)

    def abandon(self, stage_id: str) -> None:
        """Drop a stage if it still exists, leaving the rest of the database unchanged."""
        with self._database.transaction(self._spark) as tx:
            for stage in self._select(tx, "stage_id = ?", stage_id):
                if tx.execute(f"DELETE FROM {self._list} WHERE stage_id = ?", stage_id):
                    tx.execute(f"DROP TABLE {self.table(stage)}")

    @contextmanager
    def abandoned_on(self, exc_type: type[Exception], stage_id: str) -> Iterator[None]:
        """Drop the stage and re-raise if the block raises ``exc_type``."""
        try:
            yield
        except exc_type:
            self.abandon(stage_id)
            raise

    def _select(
        self, tx: Transaction, condition: str, *parameters: object
    ) -> list[Stage]:
        columns = ", ".join(field.name for field in fields(Stage))
        query = (
            f"SELECT {columns} FROM {self._list} WHERE {condition} ORDER BY opened_at"
        )
        return [Stage(*row) for row in tx.fetch(query, *parameters, limit=None)]

    def _set(
        self, tx: Transaction, stage_id: str, assignment: str, *values: object
    ) -> None:
        tx.execute(
            f"UPDATE {self._list} SET {assignment} WHERE stage_id = ?",
            *values,
            stage_id,
        )

    def _insert_once(self, table: str, df: DataFrame) -> int:
        """Insert each row exactly once into an empty table and return the row count.

        A task that fails after committing but before reporting success is retried and inserts its
        rows again. Rows with duplicate keys are therefore deleted and reinserted.
        """
        expected_count, missing_df = df.count(), df
        fetch = partial(self._database.fetch, self._spark)
        with Scratch(self._spark) as scratch:
            for _ in range(MAX_ATTEMPTS):
                self._database.append(table, missing_df)
                with self._database.transaction(self._spark) as tx:
                    if tx.count(table) == expected_count:
                        return expected_count
                    duplicates_query = (
                        f"SELECT ico FROM {table} GROUP BY ico HAVING COUNT(*) > 1"
                    )
                    tx.execute(f"DELETE FROM {table} WHERE ico IN ({duplicates_query})")
                predicates = build_text_predicates(
                    fetch, table, "ico", self._database.connections
                )
                inserted_df = self._database.read(self._spark, table, predicates)
                missing_df = scratch.materialize(
                    df.join(inserted_df, "ico", "left_anti")
                )
        raise WriteConflictError(
            f"{table} does not hold the rows that were written to it"
        )
