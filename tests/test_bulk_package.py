"""Tests that load bulk packages into a fake PostgreSQL database. Contact data is synthetic."""

from itertools import count, product

import duckdb
import pytest
from pyspark.sql import functions as F

from firmroll import schemas
from firmroll.cli import main
from firmroll.errors import ConfigurationError, EmptyLoadError
from firmroll.plans.tagging_sql import COMPANY_KEYWORDS
from firmroll.publishing.bulk_package import SCRIPT, write_package
from firmroll.publishing.statements import POSTGRESQL
from firmroll.sources.copy_text import (
    parse_copy_field,
    read_copy_lines,
    write_copy_files,
)
from tests.stand_in import FakeDatabase, parse_copy_rows
from tests.support import assert_same_rows, make_df, run_sql, collect_sorted_tuples

EMAIL = "office@firm.example"
TABLE_NAMES = {
    "companies_a": "blue",
    "companies_b": "green",
    "company_cache": "contacts",
}
ALL_SLOT_ROWS_SQL = "SELECT 'blue', * FROM blue UNION ALL SELECT 'green', * FROM green"


@pytest.fixture
def database(spark) -> FakeDatabase:
    database = FakeDatabase()
    for table in ("blue", "green"):
        database.engine.execute(POSTGRESQL.create_table(table, schemas.SLOT_SCHEMA))
    return database


@pytest.fixture
def package(spark, tmp_path):
    """Provide a factory that packages companies and their keywords and returns the script path.

    Each company counts as two accepted source rows.
    """
    output_dirs = (tmp_path / str(i) for i in count())

    def build_package(keywords_by_ico: dict[str, list[str]], **options):
        rows = [
            {"seq": 2, "ico": ico, "keywords": keywords}
            for ico, keywords in keywords_by_ico.items()
        ]
        tagged_df = make_df(spark, "company_feed", rows).withColumnRenamed(
            "seq", "n_rows"
        )
        write_package(
            tagged_df.repartition(3),
            str(output_dir := next(output_dirs)),
            TABLE_NAMES,
            **options,
        )
        return output_dir / SCRIPT

    return build_package


def test_copy_format_round_trip_preserves_values(spark, tmp_path):
    fragments = ["\\", "\t", "\n", "\r", "N", "n", ".", '"', " ", "﻿ž🐝 "]
    texts = [
        None,
        "",
        "x" * 2_000_000,
        *map("".join, product(fragments, repeat=3)),
        "\\N",
        "\\.",
    ]
    rows = [(text, [text, "b,c"] if text else []) for text in texts]
    write_copy_files(
        make_df(spark, "text string, labels array<string>", rows), f"{tmp_path}/rows"
    )
    files = (tmp_path / "rows").glob("part-*")
    decoded = [
        tuple(row)
        for file in files
        for row in parse_copy_rows(file.read_bytes().decode())
    ]
    assert sorted(decoded, key=repr) == sorted(rows, key=repr)
    first_field_df = read_copy_lines(spark, f"{tmp_path}/rows").select(
        parse_copy_field(F.col("line"), 0)
    )
    assert_same_rows(first_field_df, list(zip(texts)))


def test_scripts_alternate_slots_preserve_contacts_and_delete_missing_companies(
    database, package
):
    database.run_script(package({"1": ["a", "b"], "2": []}))
    database.engine.execute(f"UPDATE contacts SET email = '{EMAIL}'")
    active_batch_sql = "SELECT batch_id, loaded_at FROM green WHERE is_active"
    ((first_batch_id, first_loaded_at),) = database.rows(active_batch_sql)
    database.run_script(package({"1": ["c"], "3": [], "4": ["a"]}))

    cache_sql = "SELECT ico, email, keywords, created_at < updated_at FROM contacts"
    assert database.rows(cache_sql) == [
        ("1", EMAIL, ["c"], True),
        ("3", None, [], False),
        ("4", None, ["a"], False),
    ]
    meta_columns = "is_active, batch_id, row_count, loaded_at"
    assert database.rows(f"SELECT {meta_columns} FROM green") == [
        (False, first_batch_id, 4, first_loaded_at)
    ]
    ((is_active, batch_id, n_rows, loaded_at),) = database.rows(
        f"SELECT {meta_columns} FROM blue WHERE ico IS NULL"
    )
    assert (
        (is_active, n_rows) == (True, 6)
        and batch_id != first_batch_id
        and loaded_at > first_loaded_at
    )
    assert database.rows("SELECT ico FROM blue WHERE row_type = 'company'") == list(
        zip("134")
    )


@pytest.mark.parametrize(
    "fault",
    [
        "UPDATE blue SET is_active = true",
        "UPDATE green SET is_active = false",
        "UPDATE blue SET is_active = NULL",
        "INSERT INTO blue (row_type, is_active) VALUES ('meta', false)",
        None,
    ],
)
def test_script_aborts_without_changes_on_invalid_flags_or_missing_rows(
    database, package, fault
):
    database.run_script(package({"1": ["a"]}))
    script = package({"2": [], "3": []})
    if fault:
        database.engine.execute(fault)
    else:
        max(
            script.parent.glob("keywords/part-*"), key=lambda f: f.stat().st_size
        ).write_text("")
    before = database.rows(ALL_SLOT_ROWS_SQL), database.rows("SELECT * FROM contacts")
    with pytest.raises(duckdb.ConstraintException):
        database.run_script(script)
    assert (
        database.rows(ALL_SLOT_ROWS_SQL),
        database.rows("SELECT * FROM contacts"),
    ) == before


def test_write_package_rejects_empty_load_and_unsafe_config(
    spark, database, package, tmp_path
):
    with pytest.raises(EmptyLoadError):
        package({})
    database.run_script(package({}, allow_empty=True))
    empty_df = make_df(spark, "company_feed", [])
    for output_dir, table_names in [
        (tmp_path, None),
        (tmp_path / "new", {"companies_a": "a; DROP TABLE b"}),
    ]:
        with pytest.raises(ConfigurationError):
            write_package(empty_df, str(output_dir), table_names)


def test_package_command_matches_refresh_output(spark, awkward, database, tmp_path):
    table_args = [
        f"--table={name}={override}" for name, override in TABLE_NAMES.items()
    ]
    assert (
        main(["package", "--source", awkward, "--output", str(tmp_path), *table_args])
        == 0
    )
    database.run_script(tmp_path / SCRIPT)
    expected = run_sql(awkward, COMPANY_KEYWORDS).drop("organization_id")
    served_sql = f"SELECT {', '.join(expected.column_names)} FROM green JOIN contacts USING (ico)"
    assert database.rows(served_sql) == collect_sorted_tuples(expected)
