"""State tables that are hash-partitioned into buckets by key.

Appends write new rows with ``partitionBy`` and register the new folders alongside the existing
ones. Updates and deletes read the affected buckets, recompute their rows with regular joins and
write replacements. All other buckets are left untouched.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.operators.keyed import upsert
from firmroll.operators.sifting import split_by_bloom_filter, bloom_anti_join
from firmroll.operators.skew import skew_join
from firmroll.session import (
    MAX_CONCURRENT_WRITERS,
    override_conf,
    get_num_state_buckets,
)
from firmroll.sources.store import COMPRESSION, StoredTable, Version

# Maximum number of buckets that a task writes concurrently; each open file needs its own buffers.
MAX_OPEN_BUCKETS = 32


def shuffle_free_writes(spark: SparkSession) -> AbstractContextManager:
    """Let tasks write directly to the buckets, unless there are more than ``MAX_OPEN_BUCKETS``.

    This avoids shuffling the output rows, at the cost of one file per task and bucket.
    """
    return override_conf(spark, MAX_CONCURRENT_WRITERS, MAX_OPEN_BUCKETS + 1)


@dataclass(frozen=True)
class BucketedTable:
    """The stored table ``name``, bucketed on the ``by`` columns.

    Input DataFrames are evaluated more than once, so callers should materialize expensive ones.
    """

    name: str
    by: Sequence[str]

    def read(self, version: Version, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys`` on the bucketing columns."""
        table = version.tables[self.name]
        if table.n_buckets and table.folders:
            table = _select_buckets(table, self._touched(keys, table.n_buckets))
        df = version.store.read(table)
        candidates, _ = split_by_bloom_filter(df, keys, self.by)
        return skew_join(
            candidates, keys.select(*self.by), self.by, "left_semi"
        ).select(*df.columns)

    def replace(self, version: Version, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(version, rows, get_num_state_buckets(rows.sparkSession), kept=[])

    def append(self, version: Version, rows: DataFrame) -> None:
        """Append rows. Existing rows are read and rewritten only if the table needs rebucketing."""
        table = version.tables[self.name]
        if table.n_buckets == get_num_state_buckets(rows.sparkSession):
            schema_aligned_df = version.store.read(
                _select_buckets(table, set())
            ).unionByName(rows)
            self._write(version, schema_aligned_df, table.n_buckets, table.folders)
        else:
            self.replace(version, version.store.read(table).unionByName(rows))

    def remove(
        self, version: Version, rows: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Delete stored rows by ``key_columns``. ``rows`` must also have the bucketing columns."""
        if version.tables[self.name].folders:
            self.rewrite(
                version,
                rows,
                lambda existing_df: bloom_anti_join(existing_df, rows, key_columns),
            )

    def upsert(self, version: Version, rows: DataFrame) -> None:
        """Upsert rows using the bucketing columns as the key. ``rows`` must be unique by key."""
        self.rewrite(
            version, rows, lambda existing_df: upsert(existing_df, rows, self.by)
        )

    def rewrite(
        self,
        version: Version,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the buckets that ``keys`` hash to by applying ``transform`` to their rows.

        A table that is unbucketed or has a different bucket count is fully rebucketed.
        """
        table = version.tables[self.name]
        n_buckets = get_num_state_buckets(keys.sparkSession)
        if table.n_buckets != n_buckets:
            self.replace(version, transform(version.store.read(table)))
        elif affected_buckets := self._touched(keys, n_buckets):
            updated_df = transform(
                version.store.read(_select_buckets(table, affected_buckets))
            )
            unaffected = _select_buckets(
                table, set(range(n_buckets)) - affected_buckets
            )
            self._write(version, updated_df, n_buckets, unaffected.folders)

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.by), F.lit(n_buckets))

    def _touched(self, keys: DataFrame, n_buckets: int) -> set[int]:
        return set(keys.agg(F.collect_set(self._bucket(n_buckets))).first()[0])

    def _write(
        self, version: Version, rows: DataFrame, n_buckets: int, kept: list[str]
    ) -> None:
        store = version.store
        folder = store.new_folder()
        bucketed_df = rows.withColumn("bucket", self._bucket(n_buckets))
        if n_buckets >= int(rows.sparkSession.conf.get(MAX_CONCURRENT_WRITERS)):
            bucketed_df = bucketed_df.hint("rebalance", "bucket")
        bucketed_df.write.partitionBy("bucket").parquet(
            store.data_path(folder), compression=COMPRESSION
        )
        names = store.files.names(store.data_path(folder))
        new_folders = [
            f"{folder}/{name}" for name in names if name.startswith("bucket=")
        ]
        table = StoredTable.of(rows.schema, [*kept, *new_folders])
        version.tables[self.name] = replace(table, n_buckets=n_buckets)


def _select_buckets(table: StoredTable, buckets: set[int]) -> StoredTable:
    selected_folders = [
        folder for folder in table.folders if int(folder.rpartition("=")[2]) in buckets
    ]
    return replace(table, folders=selected_folders)
