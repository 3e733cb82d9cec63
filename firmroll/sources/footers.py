"""Validate each Parquet file of a table against the declared schema, using only its footer.

Spark reads a column that is missing from a file as null, which in the register means active or
current. One such file among thousands would silently publish closed companies.

Footers are read in Spark tasks with Arrow, which fetches only the end of each file. If Arrow does
not support the file system or lacks credentials, Spark's binaryFile reader is used as a fallback.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmroll.sources.files import HadoopFileSystem, escape_glob
from firmroll.sources.scratch import materialize, scratch_scope

OK = "ok"
UNREADABLE = "unreadable"
MISSING_COLUMN = "missing_column"
WRONG_TYPE = "wrong_type"
FINDINGS = "path string, status string, bad_columns array<string>, n_rows bigint"

# Reading up to this many footers on the driver is faster than launching a Spark job.
MAX_DIRECT_FILES = 16
FILES_PER_TASK = 1000
# A Parquet file ends with the footer, a 4-byte footer length and a 4-byte magic number.
_TRAILER_BYTES = 8


class FileAuditResult(NamedTuple):
    """A file's first validation error, the affected columns in code point order, and row count."""

    path: str
    status: str | None
    bad_columns: Sequence[str] = ()
    n_rows: int | None = None

    def complaint(self) -> str:
        columns = ", ".join(self.bad_columns)
        return {
            UNREADABLE: f"has the unreadable file {self.path}",
            MISSING_COLUMN: f"lacks the columns {columns} in {self.path}",
            WRONG_TYPE: f"has the wrong type for the columns {columns} in {self.path}",
        }[self.status]


class _Footer(NamedTuple):
    """Raw footer bytes, including the trailer, and the total file size."""

    content: bytes
    file_bytes: int


def audit_files(
    spark: SparkSession, uris: Sequence[str], declared: StructType
) -> DataFrame:
    """Return one ``FileAuditResult`` row per file, without stopping at invalid files.

    Column order, name case, extra columns and typed all-null columns do not fail validation. A file
    is unreadable if it duplicates a declared column or is shorter than its footer indicates.
    """
    expected_schema = to_arrow_schema(declared)
    result_schema = to_arrow_schema(StructType.fromDDL(FINDINGS))

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for record in batch.to_pylist():
                path = record.pop("path")
                footer = _Footer(**record) if record else _fetch_footer(path)
                results.append(
                    _validate_footer(path, footer, expected_schema)._asdict()
                )
            yield pa.RecordBatch.from_pylist(results, result_schema)

    n_tasks = max(len(uris) // FILES_PER_TASK, spark.sparkContext.defaultParallelism)
    paths_df = spark.createDataFrame(pa.table({"path": pa.array(uris, pa.string())}))
    results_df = materialize(
        paths_df.repartition(n_tasks).mapInArrow(audit_batches, FINDINGS)
    )
    inaccessible_df = results_df.where("status IS NULL").select("path")
    if not (
        paths := [escape_glob(unquote(row.path)) for row in inaccessible_df.collect()]
    ):
        return results_df
    binary_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    location = _normalize_uri(F.col("_metadata.file_path"))
    footers_df = binary_df.select(location, _extract_footer("content"), "length")
    # Left join because Spark's reader skips zero-byte files.
    fallback_df = inaccessible_df.select("path", _normalize_uri(F.col("path"))).join(
        footers_df, "location", "left"
    )
    fallback_df = fallback_df.selectExpr(
        "path", "nvl(footer, X'') content", "nvl(length, 0) file_bytes"
    )
    return results_df.where("status IS NOT NULL").union(
        fallback_df.mapInArrow(audit_batches, FINDINGS)
    )


def find_first_invalid_file(
    spark: SparkSession, uris: Sequence[str], declared: StructType
) -> FileAuditResult | None:
    """Return the result for the first invalid file in path order, or None if all are valid."""
    if len(uris) > MAX_DIRECT_FILES:
        with scratch_scope(spark):
            invalid_df = audit_files(spark, uris, declared).where(F.col("status") != OK)
            first_row = invalid_df.orderBy("path").first()
        return first_row and FileAuditResult(*first_row)
    expected_schema = to_arrow_schema(declared)
    for uri in sorted(uris):
        fs = HadoopFileSystem(spark, uri)
        footer = fs.tail(uri, _get_footer_length(fs.tail(uri, _TRAILER_BYTES)))
        if (
            result := _validate_footer(
                uri, _Footer(footer, fs.size(uri)), expected_schema
            )
        ).status != OK:
            return result
    return None


def _get_footer_length(trailer: bytes) -> int:
    """Return the footer plus trailer size, ignoring the invalid length field of a truncated file."""
    return _TRAILER_BYTES + (
        int.from_bytes(trailer[:4], "little") if trailer[4:] == b"PAR1" else 0
    )


def _extract_footer(content_col: str) -> Column:
    """Extract the footer and trailer in the JVM to avoid sending the whole file to Python."""
    hex_bytes = (
        F.hex(F.substring(content_col, offset, 1)) for offset in range(-5, -9, -1)
    )
    is_parquet = F.substring(content_col, -4, 4) == F.lit(b"PAR1")
    length = F.coalesce(
        F.when(is_parquet, F.conv(F.concat(*hex_bytes), 16, 10)), F.lit("0")
    )
    n_bytes = F.least(length.cast("long") + _TRAILER_BYTES, F.length(content_col)).cast(
        "int"
    )
    return F.substring(content_col, -n_bytes, n_bytes).alias("footer")


def _normalize_uri(uri: Column) -> Column:
    """Collapse the slashes after the scheme, as Spark uses one or three for URIs without a host."""
    return F.regexp_replace(uri, "^([^:/]+):/+", "$1:/").alias("location")


def _fetch_footer(uri: str) -> _Footer | None:
    """Read a file's footer with Arrow, or return None if Arrow cannot access the file."""
    try:
        fs, path = FileSystem.from_uri(uri)
        with fs.open_input_file(path) as file:

            def read_tail(n_bytes: int) -> bytes:
                return file.read_at(
                    min(n_bytes, file.size()), max(file.size() - n_bytes, 0)
                )

            return _Footer(
                read_tail(_get_footer_length(read_tail(_TRAILER_BYTES))), file.size()
            )
    except (OSError, pa.ArrowException):
        return None


def _validate_footer(
    path: str, footer: _Footer | None, expected_schema: pa.Schema
) -> FileAuditResult:
    if footer is None:
        return FileAuditResult(path, None)
    try:
        metadata = pq.read_metadata(pa.BufferReader(footer.content))
        file_schema = metadata.schema.to_arrow_schema()
    except (OSError, pa.ArrowException):
        return FileAuditResult(path, UNREADABLE)
    names = [name.lower() for name in file_schema.names]
    is_truncated = (
        _get_data_end_offset(metadata) + len(footer.content) > footer.file_bytes
    )
    if is_truncated or any(names.count(name) > 1 for name in expected_schema.names):
        return FileAuditResult(path, UNREADABLE)
    if missing := sorted(set(expected_schema.names) - set(names)):
        return FileAuditResult(path, MISSING_COLUMN, missing, metadata.num_rows)
    stored_types = dict(zip(names, file_schema.types))
    nanosecond_columns = _find_nanosecond_columns(metadata)
    type_mismatches = sorted(
        field.name
        for field in expected_schema
        if field.name in nanosecond_columns
        or not _is_compatible_type(stored_types[field.name], field.type)
    )
    return FileAuditResult(
        path, WRONG_TYPE if type_mismatches else OK, type_mismatches, metadata.num_rows
    )


def _get_data_end_offset(metadata: pq.FileMetaData) -> int:
    """Return the end offset of the last column chunk, which must precede the footer."""
    if not metadata.num_row_groups or not metadata.num_columns:
        return 0
    last_chunk = metadata.row_group(metadata.num_row_groups - 1).column(
        metadata.num_columns - 1
    )
    return (
        last_chunk.dictionary_page_offset or last_chunk.data_page_offset
    ) + last_chunk.total_compressed_size


def _find_nanosecond_columns(metadata: pq.FileMetaData) -> set[str]:
    """Return the columns with a nanosecond logical type, which Spark cannot read.

    The Arrow type is not enough: Arrow also reports INT96, which Spark can read, as nanoseconds.
    """
    columns = map(metadata.schema.column, range(metadata.num_columns))
    return {
        column.path.lower()
        for column in columns
        if "nanoseconds" in column.logical_type.to_json()
    }


def _is_compatible_type(stored: pa.DataType, declared: pa.DataType) -> bool:
    """Return whether Spark can losslessly read the stored type as the declared type."""
    types = pa.types
    if types.is_dictionary(stored):
        return _is_compatible_type(stored.value_type, declared)
    if types.is_null(stored):
        # An untyped null column is physically stored as INT32.
        return types.is_signed_integer(declared) or types.is_date(declared)
    if types.is_list(declared):
        is_list = types.is_list(stored) or types.is_large_list(stored)
        return is_list and _is_compatible_type(stored.value_type, declared.value_type)
    if types.is_string(declared):
        return stored in (pa.string(), pa.large_string(), pa.string_view(), pa.binary())
    for in_type_family in (
        types.is_signed_integer,
        types.is_floating,
        types.is_timestamp,
    ):
        if in_type_family(declared):
            return in_type_family(stored) and stored.bit_width <= declared.bit_width
    return stored == declared
