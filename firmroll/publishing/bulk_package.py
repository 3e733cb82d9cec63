"""Export a refresh as a bulk-load package for a PostgreSQL target the cluster cannot reach.

    companies/   the rows for the standby slot, in COPY text format
    keywords/    each company's labels, in the same format
    load.sql     loads and publishes the data; written last, so it marks the package as complete

Copy the folder to a host with database access and run ``psql -f load.sql`` from it. The script
uses the same statements and locks as a direct refresh, so both methods can be used on one target.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll import schemas
from firmroll.concurrency import run_concurrently
from firmroll.errors import ConfigurationError, EmptyLoadError
from firmroll.operators.loading import load_count_aggregates, stage_keywords
from firmroll.publishing import statements
from firmroll.publishing.statements import IS_COMPANY, IS_META, POSTGRESQL
from firmroll.publishing.target import CACHE_TABLE, SLOT_TABLES, TARGET_TABLES
from firmroll.sources.copy_text import (
    parse_copy_field,
    read_copy_lines,
    write_copy_files,
)
from firmroll.sources.files import HadoopFileSystem
from firmroll.sources.scratch import Scratch

COMPANIES = "companies"
KEYWORDS = "keywords"
SCRIPT = "load.sql"

_TABLE_NAME_PATTERN = r'(\w+|"[\w -]+")(\.(\w+|"[\w -]+"))?'
_COLUMNS = {
    COMPANIES: ("row_type", "ico", *schemas.ATTRIBUTES),
    KEYWORDS: ("ico", "keywords"),
}
_STAGE_SCHEMAS = {COMPANIES: schemas.COMPANIES_SCHEMA, KEYWORDS: schemas.STAGE_SCHEMA}


@dataclass(frozen=True)
class Package:
    """Manifest of a bulk-load package: file names by folder, plus row and company counts."""

    files: Mapping[str, Sequence[str]]
    row_count: int
    company_count: int


def write_package(
    tagged_df: DataFrame,
    output: str,
    table_names: Mapping[str, str] | None = None,
    allow_empty: bool = False,
) -> Package:
    """Write tagged companies as a bulk-load package to a new or empty folder.

    ``tagged_df`` must have one row per company, with ``keywords`` and ``n_rows`` columns.
    ``table_names`` maps default table names to their names in the database, where they differ.
    """
    spark = tagged_df.sparkSession
    tables = _resolve_table_names(table_names)
    fs = HadoopFileSystem(spark, output)
    if fs.names(output):
        raise ConfigurationError(
            f"a package needs a folder of its own, and {output} is in use"
        )
    with Scratch(spark) as scratch:
        # Materialize once so both sets of files and the counts come from the same rows.
        materialized_df = scratch.materialize(
            tagged_df.select("ico", *schemas.ATTRIBUTES, "keywords", "n_rows")
        )
        row_count, company_count = materialized_df.agg(*load_count_aggregates()).first()
        if company_count == 0 and not allow_empty:
            raise EmptyLoadError(
                "the source is empty: it gives no company, so nothing was packed"
            )
        companies_df = materialized_df.withColumn("row_type", F.lit("company")).select(
            *_COLUMNS[COMPANIES]
        )
        run_concurrently(
            spark,
            partial(write_copy_files, companies_df, f"{output}/{COMPANIES}"),
            partial(
                write_copy_files,
                stage_keywords(materialized_df),
                f"{output}/{KEYWORDS}",
            ),
        )
    data_files = {
        folder: sorted(
            name for name in fs.names(f"{output}/{folder}") if name[0] not in "._"
        )
        for folder in _COLUMNS
    }
    package = Package(data_files, row_count, company_count)
    fs.create_once(f"{output}/{SCRIPT}", build_load_script(package, tables))
    return package


def read_package(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``ico`` with its ``company_line`` and ``stage_line``; a missing line is null."""

    def read_lines(subfolder: str, line_column: str) -> DataFrame:
        ico = parse_copy_field(F.col("line"), _COLUMNS[subfolder].index("ico"))
        return (
            read_copy_lines(spark, f"{folder}/{subfolder}")
            .select(ico, "line")
            .toDF("ico", line_column)
        )

    return read_lines(COMPANIES, "company_line").join(
        read_lines(KEYWORDS, "stage_line"), "ico", "full"
    )


def build_load_script(
    package: Package, table_names: Mapping[str, str] | None = None
) -> str:
    """Build a package's psql script, which requires PostgreSQL 13 and stops at the first error."""
    tables = _resolve_table_names(table_names)
    slot_tables = {slot: tables[name] for slot, name in SLOT_TABLES.items()}
    lock_statements = [
        statements.lock_meta_row(table) for table in slot_tables.values()
    ]
    publish_statements = [
        *lock_statements,
        *_validation_statements(slot_tables, package),
        *_replace_standby(slot_tables),
        *statements.merge_cache(tables[CACHE_TABLE], f"staged_{KEYWORDS}", "now()"),
        *_swap_flags(slot_tables, package),
    ]
    cleanup_statements = [
        f"DELETE FROM {table} WHERE {IS_COMPANY} "
        f"AND NOT (SELECT is_active FROM {table} WHERE {IS_META})"
        for table in slot_tables.values()
    ]
    session_settings = [
        r"\set ON_ERROR_STOP on",
        r"\encoding UTF8",
        "SET statement_timeout = 0",
    ]
    steps = {
        f"Run this in the package's folder: psql -f {SCRIPT}": session_settings,
        "Stage all files in tables that only this session sees.": _load_staging_tables(
            package
        ),
        "Create what a new target lacks.": _wrap_in_transaction(
            _setup_statements(slot_tables, tables[CACHE_TABLE])
        ),
        "Load the standby slot, merge the cache and swap the flags.": _wrap_in_transaction(
            publish_statements
        ),
        "Clear the slot that was live.": _wrap_in_transaction(
            [*lock_statements, *cleanup_statements]
        ),
    }
    return "\n".join(
        f"-- {title}\n"
        + "".join(f"{line}\n" if line[0] == "\\" else f"{line};\n" for line in lines)
        for title, lines in steps.items()
    )


def _resolve_table_names(table_names: Mapping[str, str] | None) -> dict[str, str]:
    tables = {name: (table_names or {}).get(name, name) for name in TARGET_TABLES}
    for table in tables.values():
        if not re.fullmatch(_TABLE_NAME_PATTERN, table):
            raise ConfigurationError(f"{table!r} is not the name of a table")
    return tables


def _wrap_in_transaction(body: Sequence[str]) -> list[str]:
    return ["BEGIN", *body, "COMMIT"]


def _create_temp_table(table: str, schema: str, *constraints: str) -> str:
    ddl = POSTGRESQL.create_table(table, schema, *constraints)
    return ddl.replace("TABLE", "TEMPORARY TABLE", 1)


def _load_staging_tables(package: Package) -> list[str]:
    lines = []
    for folder, columns in _COLUMNS.items():
        staging_table = f"staged_{folder}"
        lines.append(_create_temp_table(staging_table, _STAGE_SCHEMAS[folder]))
        for file_name in package.files[folder]:
            lines.append(
                f"\\copy {staging_table} ({', '.join(columns)}) FROM '{folder}/{file_name}'"
            )
        lines += [
            f"CREATE UNIQUE INDEX {staging_table}_key ON {staging_table} (ico)",
            f"ANALYZE {staging_table}",
        ]
    return lines


def _setup_statements(slot_tables: Mapping[str, str], cache_table: str) -> list[str]:
    meta_inserts = [
        f"INSERT INTO {table} (row_type, is_active, batch_id, row_count, loaded_at, updated_at) "
        f"SELECT 'meta', {str(slot == 'A').lower()}, gen_random_uuid(), 0, now(), now() "
        f"WHERE NOT EXISTS (SELECT * FROM {table} WHERE {IS_META})"
        for slot, table in slot_tables.items()
    ]
    ddl = POSTGRESQL.create_cache(f"IF NOT EXISTS {cache_table}")
    return [ddl, statements.lock_table(cache_table), *meta_inserts]


def _validation_statements(
    slot_tables: Mapping[str, str], package: Package
) -> list[str]:
    """Build SQL that records the pre-load state in one row, validated by CHECK constraints."""
    checks = {
        "exactly_one_slot_is_active": "(n_a = 1 AND n_b = 1 AND a_active <> b_active) IS TRUE",
        "all_files_are_whole": f"n_companies = {package.company_count} AND n_staged = n_companies",
    }
    column_queries = {
        **{
            f"n_{s.lower()} bigint": f"count(*) FROM {t} WHERE {IS_META}"
            for s, t in slot_tables.items()
        },
        **{
            f"{slot.lower()}_active boolean": f"bool_and(is_active) FROM {table} WHERE {IS_META}"
            for slot, table in slot_tables.items()
        },
        "n_companies bigint": f"count(*) FROM staged_{COMPANIES}",
        "n_staged bigint": f"count(*) FROM staged_{KEYWORDS}",
    }
    constraints = (
        f"CONSTRAINT {name} CHECK ({condition})" for name, condition in checks.items()
    )
    select_list = ", ".join(f"(SELECT {query})" for query in column_queries.values())
    ddl = _create_temp_table("before_load", ", ".join(column_queries), *constraints)
    return [ddl, f"INSERT INTO before_load SELECT {select_list}"]


def _was_live(slot: str) -> str:
    return f"(SELECT {slot.lower()}_active FROM before_load)"


def _replace_standby(slot_tables: Mapping[str, str]) -> list[str]:
    lines = []
    for slot, table in slot_tables.items():
        insert_sql = statements.insert_companies(table, f"staged_{COMPANIES}", "now()")
        lines.append(
            f"DELETE FROM {table} WHERE {IS_COMPANY} AND NOT {_was_live(slot)}"
        )
        lines.append(f"{insert_sql} WHERE NOT {_was_live(slot)}")
    return lines


def _swap_flags(slot_tables: Mapping[str, str], package: Package) -> list[str]:
    batch_assignments = f"batch_id = gen_random_uuid(), loaded_at = now(), row_count = {package.row_count}"
    lines = []
    for slot, table in slot_tables.items():
        update_prefix = f"UPDATE {table} SET updated_at = now(), is_active"
        lines.append(
            f"{update_prefix} = true, {batch_assignments} WHERE {IS_META} AND NOT {_was_live(slot)}"
        )
        lines.append(f"{update_prefix} = false WHERE {IS_META} AND {_was_live(slot)}")
    return lines
