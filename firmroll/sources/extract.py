"""Extract a consistent snapshot of the register from a database with concurrent writers.

Tasks read over separate connections, each of which would see the database at a different point in
time. PostgreSQL can export a snapshot for all connections to import. Other databases are re-read
until two consecutive passes return the same rows: no row changed between its two reads, so the
result matches the committed state between the passes. Only a change that is made and reverted
within those two passes could go undetected.

Neither strategy writes to the source or holds locks that block writers during the extract.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmroll import schemas
from firmroll.concurrency import run_concurrently
from firmroll.errors import SourceError
from firmroll.register import Register
from firmroll.sources.jdbc import Database, Transaction
from firmroll.sources.splits import SplitKey, build_range_predicates
from firmroll.sources.store import TableStore, Version

MAX_PASSES = 6
# History tables can be skewed toward one organization, so its rows must be splittable too.
SPLIT_KEYS = {
    "organizations": SplitKey("id"),
    "identifier_entries": SplitKey("organization_id", ["ipo"]),
    "name_entries": SplitKey("entry_id"),
    "address_entries": SplitKey("entry_id"),
    "activity_entries": SplitKey("organization_id", ["LENGTH(description)"]),
    "activity_codes": SplitKey("id"),
}

_ON_CONNECT = "sessionInitStatement"
_FROZEN = "SET TRANSACTION ISOLATION LEVEL REPEATABLE READ, READ ONLY"

log = logging.getLogger(__name__)

# Writes a table to shared storage and returns a DataFrame that reads it back.
MaterializeFn = Callable[[str, DataFrame], DataFrame]


def extract_register(database: Database, store: TableStore) -> Register:
    """Extract all six tables in full for refreshes to read, and commit them atomically."""

    def extract(version: Version) -> None:
        def materialize_table(name: str, rows: DataFrame) -> DataFrame:
            version.replace(name, rows)
            return version.read(name)

        copy_register(store.spark, database, materialize_table)

    committed_version = store.update(extract)
    return Register(
        **{name: committed_version.read(name) for name in schemas.REGISTER_SCHEMAS}
    )


def copy_register(
    spark: SparkSession,
    database: Database,
    keep: MaterializeFn,
    wanted: Mapping[str, str] | None = None,
) -> Register:
    """Copy a consistent snapshot of the register, applying any per-table filters in ``wanted``.

    Raises ``SourceError`` if shared snapshots are unsupported and no two consecutive passes match.
    """

    def copy_tables(source: Database) -> Register:
        tables = scan_database(spark, source, wanted).tables()
        materialized_dfs = run_concurrently(
            spark, *(partial(keep, name, df) for name, df in tables.items())
        )
        return Register(**dict(zip(tables, materialized_dfs)))

    if supports_shared_snapshots(database):
        with shared_snapshot(spark, database) as snapshot_db:
            return copy_tables(snapshot_db)
    previous_checksums = None
    for _ in range(MAX_PASSES):
        register = copy_tables(database)
        checksums = run_concurrently(
            spark,
            *(partial(_compute_checksum, df) for df in register.tables().values()),
        )
        if checksums == previous_checksums:
            return register
        if previous_checksums:
            log.info("the register changed while it was read; reading it again")
        previous_checksums = checksums
    raise SourceError(
        f"the register kept changing while it was read {MAX_PASSES} times"
    )


def supports_shared_snapshots(database: Database) -> bool:
    """Return whether the database supports ``shared_snapshot``."""
    return database.url.startswith("jdbc:postgresql:")


@contextmanager
def shared_snapshot(spark: SparkSession, database: Database) -> Iterator[Database]:
    """Yield connection settings that pin all Spark reads to one PostgreSQL snapshot.

    The snapshot stays valid until the block exits, so retried tasks see the same rows.
    """
    with database.transaction(spark) as txn:
        snapshot_statements = [
            _FROZEN,
            f"SET TRANSACTION SNAPSHOT '{_export_snapshot(txn)}'",
        ]
        init_sql = "; ".join(
            filter(None, [*snapshot_statements, database.properties.get(_ON_CONNECT)])
        )
        # The snapshot requires a transaction, which Spark only uses with a positive fetch size.
        fetch_size = max(int(database.options()["fetchsize"]), 1)
        overrides = {_ON_CONNECT: init_sql, "fetchsize": str(fetch_size)}
        yield replace(database, properties={**database.properties, **overrides})


def scan_database(
    spark: SparkSession, database: Database, wanted: Mapping[str, str] | None = None
) -> Register:
    """Lazily scan the six tables with their declared schemas. Each task sees data as of its read."""
    fetch = partial(database.fetch, spark)

    def scan_table(name: str) -> DataFrame:
        table = database.table(name)
        condition = f"({(wanted or {}).get(name, '1 = 1')})"
        predicates = build_range_predicates(
            fetch, table, SPLIT_KEYS[name], database.connections, condition
        )
        df = database.read(
            spark, table, [f"{condition} AND {predicate}" for predicate in predicates]
        )
        schema = StructType.fromDDL(schemas.REGISTER_SCHEMAS[name])
        if missing := [column for column in schema.names if column not in df.columns]:
            raise SourceError(f"table {name} lacks the columns {', '.join(missing)}")
        return df.select([F.col(field.name).cast(field.dataType) for field in schema])

    scans = run_concurrently(
        spark, *(partial(scan_table, name) for name in schemas.REGISTER_SCHEMAS)
    )
    return Register(**dict(zip(schemas.REGISTER_SCHEMAS, scans)))


def _export_snapshot(txn: Transaction) -> str:
    txn.execute(_FROZEN)
    # The exporting connection is idle while the tasks read and must not time out.
    txn.execute("SET LOCAL idle_in_transaction_session_timeout = 0")
    return txn.fetch("SELECT pg_export_snapshot()")[0][0]


def _compute_checksum(rows: DataFrame) -> tuple:
    """Return the row count and sum of row hashes, independent of row order and partitioning."""
    # xxhash64 skips nulls, so null flags are needed to detect a value moving between columns.
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns))
    return tuple(rows.agg(F.count("*"), F.sum(row_hash.cast("decimal(28, 0)"))).first())
