"""Helpers for building small tables and comparing results."""

import io
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmroll import schemas
from firmroll.publishing.statements import get_dialect
from firmroll.register import Register
from firmroll.sources.jdbc import Database

TERMS_SCHEMA = "rule_pos int, keyword string, min_hits int, term string"


def get_sample_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples in column order or dicts. Missing columns become null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schemas.TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame. ``schema`` is either a known table name or a DDL string."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_named_register(
    spark: SparkSession, companies: list[tuple[int, str]]
) -> Register:
    """Build a register of active organizations from (number, name) pairs, using indices as IDs."""
    tables = {name: [] for name in schemas.REGISTER_SCHEMAS}
    for org_id, (number, name) in enumerate(companies):
        tables["organizations"].append({"id": org_id, "source_register": "trades"})
        tables["identifier_entries"].append((org_id, number))
        tables["name_entries"].append((org_id, org_id, name, date(2020, 1, 1)))
    return Register(
        **{name: make_df(spark, name, rows) for name, rows in tables.items()}
    )


def populate_database(
    spark: SparkSession, database: Database, register: Register
) -> Database:
    for name, df in register.tables().items():
        table = database.table(name)
        with database.transaction(spark) as session:
            session.execute(
                get_dialect(database).create_table(table, schemas.TABLE_SCHEMAS[name])
            )
        database.append(table, df)
    return database


def append_table_file(
    folder: Path | str, table_name: str, rows: Iterable[Mapping | tuple]
) -> None:
    """Append rows to a table in ``folder`` as a new Parquet file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Streaming queries ignore hidden files, so write to one and rename it to avoid partial reads.
    pq.write_table(make_arrow_table(table_name, rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(folder: Path | str, tables: Mapping[str, Iterable]) -> str:
    """Write every known table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in schemas.TABLE_SCHEMAS:
        append_table_file(folder, name, tables.get(name, []))
    return str(folder)


def write_exports(folder: Path, **tables: list[str] | str | None) -> None:
    """Write the register CSVs: lists get a header, strings are written as is, None is skipped."""
    for name, schema in schemas.REGISTER_SCHEMAS.items():
        content = tables.get(name, [])
        if isinstance(content, list):
            content = "\n".join(
                [",".join(StructType.fromDDL(schema).names), *content, ""]
            )
        if content is not None:
            (folder / f"{name}.csv").write_bytes(content.encode())


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def get_explain_output(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_dicts(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def collect_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in collect_dicts(table)), key=repr)


def _to_comparable(value: object) -> object:
    if isinstance(value, float):
        return f"{value:.10g}"
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, (list, tuple)) else value
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert rows match in any order, counting duplicates. For tables, also check column names."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if not isinstance(expected, list):
        assert actual.schema.names == expected.schema.names
        expected = collect_sorted_tuples(expected)
    actual_counts, expected_counts = (
        Counter(map(_to_comparable, rows))
        for rows in (collect_sorted_tuples(actual), expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{len(extra)} surplus rows, such as {extra[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )
