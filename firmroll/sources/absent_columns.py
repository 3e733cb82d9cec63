"""Distinguish columns missing from a Parquet file from all-null columns at read time.

Files that arrive later in a stream cannot be validated in advance, and one without ``effective_to``
would make all of its entries look current. Spark fills a missing column with its default value, if
it has one. Each column therefore gets a sentinel default that never occurs in real data, and reading
the sentinel raises an error. This needs no extra scan and works on every file system.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Spark's metadata key for the default of a column added to a table after its files were written.
_DEFAULT_KEY = "EXISTS_DEFAULT"
# Missing-column sentinels by type. Booleans have no unused value, so they are not checked.
_SENTINELS = {
    "bigint": "-9223372036854775783L",
    "double": "-1.2345678987654321E307D",
    "string": "'<column absent from its file>'",
    "array<string>": "ARRAY('<column absent from its file>')",
    "date": "DATE '9876-05-04'",
    "timestamp": "TIMESTAMP '9876-05-04 03:02:01.123456Z'",
}


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a read schema with the sentinel defaults that ``fail_on_missing_columns`` detects."""
    read_schema = StructType()
    for field in schema:
        sentinel = _SENTINELS.get(field.dataType.simpleString())
        read_schema.add(
            field.name,
            field.dataType,
            metadata={_DEFAULT_KEY: sentinel} if sentinel else None,
        )
    return read_schema


def fail_on_missing_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Guard each column so that evaluating it fails if the row's source file lacks it.

    Unused columns are still pruned.
    """

    def guard_column(field: StructField) -> Column:
        column = F.col(field.name)
        if _DEFAULT_KEY not in field.metadata:
            return column
        message_prefix = F.lit(f"table {table_name} lacks the column {field.name} in ")
        error_expr = F.raise_error(F.concat(message_prefix, "_metadata.file_path"))
        is_missing = column == F.expr(field.metadata[_DEFAULT_KEY])
        return F.when(is_missing, error_expr).otherwise(column).alias(field.name)

    return df.select(*map(guard_column, df.schema))
