"""A versioned table store that commits multiple plain Parquet writes atomically.

    ROOT/data/<time>-<id>/   immutable data files written by Spark
    ROOT/versions/<n>.json   manifest listing each table's data folders

A job that fails before committing its manifest has no visible effect, and readers stay pinned to
the version they opened. Reading a table is a plain scan of its folders. The store never deletes
data: ``superseded_folders`` lists what a retention job may remove.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmroll.errors import SourceError, WriteConflictError
from firmroll.sources.files import HadoopFileSystem
from firmroll.sources.tables import empty_table

# Favor a high compression ratio, since every version stays on disk until a retention job runs.
COMPRESSION = "zstd"

_SORTABLE_TIME_FORMAT = "%Y%m%dT%H%M%S%f"


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: schema, data folders and bucket count (0 if unbucketed)."""

    schema: dict
    folders: Sequence[str] = ()
    n_buckets: int = 0

    @staticmethod
    def of(schema: StructType | str, folders: Sequence[str] = ()) -> "StoredTable":
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return StoredTable(struct_type.toNullable().jsonValue(), folders)


class TableStore:
    """Versioned tables under one root folder. Requires a file system with atomic rename."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFileSystem(spark, root)

    def current(self) -> "Version":
        """Return the latest version. A new store is at version 0 and has no tables."""
        # Version numbers are contiguous, so exponential search finds the latest without a listing.
        number, step = 0, 1
        while step:
            if self.files.exists(self._version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        manifest = (
            json.loads(self.files.read_text(self._version_file(number)))
            if number
            else {}
        )
        tables = {
            name: StoredTable(**table)
            for name, table in manifest.get("tables", {}).items()
        }
        return Version(self, number, tables, manifest.get("notes", {}))

    def update(self, update_fn: Callable[["Version"], object]) -> "Version":
        """Apply ``update_fn`` to the latest version in place, and commit the result if it changed.

        Raises ``WriteConflictError`` if a concurrent writer committed first.
        """
        version = self.current()
        original_json = version.to_json()
        update_fn(version)
        if version.to_json() != original_json:
            version.number += 1
            if not self.files.create_once(
                self._version_file(version.number), version.to_json()
            ):
                raise WriteConflictError(f"another writer has changed {self.root}")
        return version

    def create(self, name: str, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        self.update(lambda version: version.create(name, schema))

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the committed data."""
        table = self.write(rows)
        return self.update(lambda version: version.tables.update({name: table})).read(
            name
        )

    def write(self, rows: DataFrame) -> StoredTable:
        """Write rows to a new folder, invisible to readers until a version references it."""
        folder = self.new_folder()
        rows.write.parquet(self.data_path(folder), compression=COMPRESSION)
        return StoredTable.of(rows.schema, [folder])

    def read(self, table: StoredTable) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        paths = [self.data_path(folder) for folder in table.folders if folder]
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def new_folder(self) -> str:
        return f"{datetime.now(UTC):{_SORTABLE_TIME_FORMAT}}-{uuid4().hex}"

    def data_path(self, folder: str) -> str:
        return f"{self.root}/data/{folder}"

    def superseded_folders(self, min_age: timedelta = timedelta(days=7)) -> list[str]:
        """List data folders older than ``min_age`` that the latest version does not reference.

        ``min_age`` must exceed the longest job duration to exclude in-flight writes. Readers of an
        earlier version may still need these folders.
        """
        cutoff = f"{datetime.now(UTC) - min_age:{_SORTABLE_TIME_FORMAT}}"
        tables = self.current().tables.values()
        referenced = {folder for table in tables for folder in table.folders if folder}
        partially_referenced = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        expired = {
            folder
            for folder in self.files.names(f"{self.root}/data")
            if folder < cutoff
        }
        for folder in expired & partially_referenced:
            names = self.files.names(self.data_path(folder))
            expired |= {
                f"{folder}/{name}" for name in names if not name.startswith("_")
            }
        return [
            self.data_path(folder)
            for folder in sorted(expired - partially_referenced - referenced)
        ]

    def _version_file(self, number: int) -> str:
        return f"{self.root}/versions/{number}.json"


@dataclass
class Version:
    """A snapshot of a store: its tables and the small JSON metadata (``notes``) committed with them."""

    store: TableStore
    number: int
    tables: dict[str, StoredTable]
    notes: dict

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise SourceError(f"table {name} not found in {self.store.root}")
        return self.store.read(self.tables[name])

    def create(self, name: str, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(name, StoredTable.of(schema))

    def clear(self, name: str, schema: StructType | str) -> None:
        self.tables[name] = StoredTable.of(schema)

    def replace(self, name: str, rows: DataFrame) -> None:
        self.tables[name] = self.store.write(rows)

    def to_json(self) -> str:
        tables = {name: asdict(table) for name, table in self.tables.items()}
        return json.dumps({"tables": tables, "notes": self.notes}, sort_keys=True)
