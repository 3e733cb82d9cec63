"""Read Parquet tables from a common folder using their declared schemas."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmroll import schemas
from firmroll.errors import SourceError
from firmroll.register import Register
from firmroll.session import get_max_batch_bytes
from firmroll.sources.absent_columns import (
    with_sentinel_defaults,
    fail_on_missing_columns,
)
from firmroll.sources.files import HadoopFileSystem, escape_glob
from firmroll.sources.footers import audit_files, find_first_invalid_file

_READ_OPTIONS = {
    # Without this, Spark silently skips subfolders that are not named like partitions
    # (``year=2020``), and lets partition values override the column stored in the files.
    "recursiveFileLookup": True,
    "parquet.page.verify-checksum.enabled": True,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``, either a single file or a folder that is scanned recursively.

    Raises ``SourceError`` with the file path if any file is unreadable or does not match the
    schema. A page checksum mismatch fails the job that reads the page.
    """
    return _validate_files(name, _open_table(spark, folder, name))


def read_files(spark: SparkSession, name: str, paths: Sequence[str]) -> DataFrame:
    """Read the given files of a table, with the same validation as ``read_table``."""
    if not paths:
        return empty_table(spark, schemas.TABLE_SCHEMAS[name])
    return _validate_files(name, _scan(spark, name, *map(escape_glob, paths)))


def audit_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Return the ``path``, ``status``, ``bad_columns`` and ``n_rows`` of each file in a table."""
    uris = _open_table(spark, folder, name).inputFiles()
    return audit_files(spark, uris, StructType.fromDDL(schemas.TABLE_SCHEMAS[name]))


def _scan(spark: SparkSession, name: str, *patterns: str) -> DataFrame:
    return (
        spark.read.schema(schemas.TABLE_SCHEMAS[name])
        .options(**_READ_OPTIONS)
        .parquet(*patterns)
    )


def _open_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    try:
        return _scan(spark, name, f"{folder}/{name}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SourceError(f"table {name} not found in {folder}") from error


def _validate_files(name: str, df: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(schemas.TABLE_SCHEMAS[name])
    if invalid_file := find_first_invalid_file(
        df.sparkSession, df.inputFiles(), schema
    ):
        raise SourceError(f"table {name} {invalid_file.complaint()}")
    return df


def list_files(df: DataFrame) -> DataFrame:
    """Return the ``path``, ``length`` and ``modificationTime`` of a DataFrame's input files."""
    spark = df.sparkSession
    paths = [escape_glob(unquote(uri)) for uri in df.inputFiles()]
    if not paths:
        return empty_table(
            spark, "path string, length bigint, modificationTime timestamp"
        )
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files_df.select("path", "length", "modificationTime")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` as a stream that ingests new files as they arrive.

    Existing files are validated as in ``read_table``. If a later file lacks a column that the query
    uses, the query fails with the file and column names before that micro-batch has any effect.
    """
    if HadoopFileSystem(spark, folder).exists(f"{folder}/{name}.parquet"):
        read_table(spark, folder, name)
    reader = spark.readStream.schema(
        with_sentinel_defaults(StructType.fromDDL(schemas.TABLE_SCHEMAS[name]))
    )
    # The stream reader treats a plain path as a folder; a glob pattern also matches a single file.
    pattern = f"{folder}/{{{name}.parquet}}"
    stream_df = reader.options(
        **_READ_OPTIONS, maxBytesPerTrigger=get_max_batch_bytes(spark)
    ).parquet(pattern)
    return fail_on_missing_columns(stream_df, name)


def scan_registry(spark: SparkSession, folder: str) -> Register:
    """Read the six register tables."""
    return Register(
        **{name: read_table(spark, folder, name) for name in schemas.REGISTER_SCHEMAS}
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in struct_type
    ]
    return spark.range(1).select(*null_columns).limit(0)
