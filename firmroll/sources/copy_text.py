"""PostgreSQL's COPY text format: one line per row, tab-delimited fields, and ``\\N`` for null.

Unlike in CSV, values never contain raw line breaks, so every file is splittable across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

NULL = r"\N"
# Escape sequences for control characters. A literal backslash is escaped by doubling it.
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def write_copy_files(rows: DataFrame, folder: str) -> None:
    """Write all columns in schema order, as UTF-8 without a header. Arrays must contain strings."""
    values = (
        (
            to_array_literal(rows[field.name])
            if isinstance(field.dataType, ArrayType)
            else rows[field.name].cast("string")
        )
        for field in rows.schema
    )
    rows.select(F.concat_ws("\t", *map(_encode_copy_field, values))).write.text(
        folder, "none", "\n"
    )


def read_copy_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files into a single ``line`` column, without line terminators."""
    return spark.read.text(folder, lineSep="\n").toDF("line")


def parse_copy_field(line: Column, index: int) -> Column:
    """Extract the field at the zero-based ``index`` and decode it to a string."""

    def unescape(segment: Column) -> Column:
        for character, escape in _ESCAPES.items():
            segment = F.replace(segment, F.lit(escape), F.lit(character))
        return segment

    field = F.split(line, "\t", index + 2)[index]
    # Split on escaped backslashes first, so every remaining backslash starts an escape sequence.
    decoded = F.array_join(F.transform(F.split(field, r"\\\\"), unescape), "\\")
    return F.when(field != NULL, decoded)


def to_array_literal(strings: Column) -> Column:
    """Format a string array as a PostgreSQL ``text[]`` literal, quoting every non-null element."""

    def quote(element: Column) -> Column:
        return F.concat(
            F.lit('"'), F.regexp_replace(element, r'["\\]', r"\\$0"), F.lit('"')
        )

    return F.concat(
        F.lit("{"), F.array_join(F.transform(strings, quote), ",", "NULL"), F.lit("}")
    )


def _encode_copy_field(value: Column) -> Column:
    for character, escape in {"\\": "\\\\", **_ESCAPES}.items():
        value = F.replace(value, F.lit(character), F.lit(escape))
    return F.coalesce(value, F.lit(NULL))
