"""Lossless CSV export and import of the register tables.

The format matches PostgreSQL's ``COPY ... CSV HEADER``: UTF-8, quotes doubled inside quoted
values, an unquoted empty field for null and "" for the empty string. Each table is stored at
``NAME.csv``, either a single file or a folder that is read recursively. Values may contain line
breaks, so files are not splittable; large tables should be delivered as multiple files.
"""

import csv
from functools import partial
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from firmroll import schemas
from firmroll.concurrency import run_concurrently
from firmroll.errors import SourceError
from firmroll.register import Register
from firmroll.sources.files import HadoopFileSystem
from firmroll.sources.store import TableStore, Version

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"
# Substrings of Spark error messages that indicate a schema mismatch.
_SCHEMA_ERROR_MARKERS = ("MALFORMED_RECORD_IN_PARSING", "CSV header")


def export_register(register: Register, folder: str) -> None:
    """Export the six register tables as CSV. They must not already exist in ``folder``."""

    def export_table(name: str, df: DataFrame) -> None:
        writer = df.write.options(**_CSV_OPTIONS, header=True, lineSep="\n")
        writer.csv(f"{folder}/{name}.csv", timestampFormat=_TIMESTAMP_FORMAT)

    export_tasks = (
        partial(export_table, name, df) for name, df in register.tables().items()
    )
    run_concurrently(register.organizations.sparkSession, *export_tasks)


def read_export(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one table with its declared schema, matching columns by name and ignoring extra ones.

    A missing table or column raises ``SourceError`` immediately. A value of the wrong type, or a
    file with a different header, fails the job that reads it.
    """
    path = f"{folder}/{table_name}.csv"
    if not HadoopFileSystem(spark, path).exists(path):
        raise SourceError(f"table {table_name} not found in {folder}")
    schema = StructType.fromDDL(schemas.TABLE_SCHEMAS[table_name])
    header = _read_header(spark, path)
    missing_columns = [column for column in schema.names if column not in header]
    if missing_columns:
        raise SourceError(
            f"table {table_name} lacks the columns {', '.join(missing_columns)}"
        )
    file_schema = StructType(
        [
            schema[c] if c in schema.names else StructField(c, StringType())
            for c in header
        ]
    )
    # Spark also reads any value equal to nullValue as null, so use one that is not in the data.
    reader = spark.read.options(
        **_CSV_OPTIONS, header=True, multiLine=True, nullValue=uuid4().hex
    )
    strict_reader = reader.options(
        mode="FAILFAST", enforceSchema=False, columnPruning=False
    )
    return (
        strict_reader.schema(file_schema)
        .csv(path, recursiveFileLookup=True)
        .select(*schema.names)
    )


def _read_header(spark: SparkSession, path: str) -> list[str]:
    lines = spark.read.text(path, recursiveFileLookup=True)
    first_line = lines.filter("_metadata.file_block_start = 0").first()
    return next(csv.reader([first_line.value]), []) if first_line else []


def import_register(folder: str, store: TableStore) -> Register:
    """Atomically import the six CSV exports as typed tables. If one is invalid, none is stored."""

    def import_table(version: Version, name: str) -> None:
        try:
            version.replace(name, read_export(store.spark, folder, name))
        except (Py4JJavaError, PySparkException) as error:
            if not any(marker in str(error) for marker in _SCHEMA_ERROR_MARKERS):
                raise
            raise SourceError(
                f"table {name} has a row that does not fit its schema"
            ) from error

    def import_all_tables(version: Version) -> None:
        run_concurrently(
            store.spark,
            *(
                partial(import_table, version, name)
                for name in schemas.REGISTER_SCHEMAS
            ),
        )

    committed_version = store.update(import_all_tables)
    return Register(
        **{name: committed_version.read(name) for name in schemas.REGISTER_SCHEMAS}
    )
