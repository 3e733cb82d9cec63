"""Tests for balanced JDBC range partitioning and consistent reads under concurrent writes."""

import re
from itertools import count

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmroll import schemas
from firmroll.errors import SourceError
from firmroll.operators.profiles import CURRENT_ROW_FILTERS
from firmroll.publishing.refresh import open_register
from firmroll.sources import extract
from firmroll.sources.extract import SPLIT_KEYS, extract_register, scan_database
from firmroll.sources.jdbc import Database
from firmroll.sources.scratch import materialize
from firmroll.sources.splits import (
    SplitKey,
    build_range_predicates,
    build_text_predicates,
)
from firmroll.sources.store import TableStore
from tests.stand_in import SNAPSHOT_ID, FakeDatabase
from tests.support import (
    assert_same_rows,
    populate_database,
    make_named_register,
    get_sample_folder,
    collect_sorted_tuples,
)

KEYS = st.one_of(st.none(), st.integers(-3, 3), st.integers(-(2**63), 2**63 - 1))
TEXT_KEYS = st.lists(
    st.none() | st.text("01aAbB", max_size=3) | st.text("0a '\\ž", max_size=3)
)


def count_rows_per_predicate(table: str, predicates: list[str]) -> list[int]:
    """Return the row count for each predicate, asserting that every row matches exactly one."""
    match_count_expr = " + ".join(
        f"coalesce({predicate}, false)::int" for predicate in predicates
    )
    count_exprs = ", ".join(
        f"count(*) FILTER ({condition})"
        for condition in [f"{match_count_expr} <> 1", *predicates]
    )
    ((n_violations, *sizes),) = fetch(f"SELECT {count_exprs} FROM {table}")
    assert n_violations == 0
    return sizes


def fetch(query: str) -> list[tuple]:
    return duckdb.sql(query).fetchall()


@pytest.mark.parametrize("parts", [8, 32])
@pytest.mark.parametrize(
    "conditions", [{}, CURRENT_ROW_FILTERS], ids=["all", "current"]
)
def test_partition_skew_is_bounded_and_only_hot_keys_are_hashed(parts, conditions):
    for name, key in SPLIT_KEYS.items():
        table = f"'{get_sample_folder('sf0.1')}/{name}.parquet'"
        row_filter = conditions.get(name, "true")
        predicates = build_range_predicates(fetch, table, key, parts, row_filter)
        sizes = count_rows_per_predicate(
            f"(FROM {table} WHERE {row_filter})", predicates
        )
        assert len(sizes) <= parts and max(sizes) <= 2 * sum(sizes) / parts
        for predicate in predicates[1:-1]:
            for hot_key in re.findall(rf"{key.column} [<>] (-?\d+) OR MOD", predicate):
                ((n_rows,),) = fetch(
                    f"SELECT count(*) FROM {table} WHERE {key.column} = {hot_key}"
                )
                assert n_rows > sum(sizes) / parts / 4
            assert re.match(
                rf"{key.column} >= -?\d+ AND .*{key.column} <=? -?\d+", predicate
            )


@pytest.mark.parametrize("number", ["ico", "left(ico, 5) || '000'"])
def test_company_numbers_are_partitioned_into_balanced_ranges(number):
    table = f"(SELECT {number} AS ico FROM '{get_sample_folder('sf0.1')}/companies_a.parquet')"
    predicates = build_text_predicates(fetch, table, "ico", 8)
    sizes = count_rows_per_predicate(table, predicates)
    assert len(sizes) == 8 and max(sizes) <= 1.2 * sum(sizes) / 8
    assert all(
        re.fullmatch(r"ico >= '\d+' AND ico < '\d+'", predicate)
        for predicate in predicates[1:-1]
    )


@settings(deadline=None, max_examples=60)
@given(TEXT_KEYS, TEXT_KEYS, st.integers(1, 6), st.sampled_from(["C", "NOCASE"]))
def test_every_text_key_is_read_once_in_any_collation(
    initial_keys, new_keys, n_partitions, collation
):
    for name, keys in {
        "counted": initial_keys,
        "later": initial_keys + new_keys,
    }.items():
        duckdb.register(name, pa.table({"k": pa.array(keys, pa.string())}))
    with_collation = f"(SELECT k COLLATE {collation} AS k FROM {{}})".format
    count_rows_per_predicate(
        with_collation("later"),
        build_text_predicates(fetch, with_collation("counted"), "k", n_partitions),
    )


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_hot_key_is_split_across_partitions(hot):
    table = f"(SELECT if(n % 3 = 0, {hot}, n * n * n - 999) AS k, n FROM range(30000) t (n)) AS t"
    assert (
        max(
            count_rows_per_predicate(
                table, build_range_predicates(fetch, table, SplitKey("k", ["n"]), 12)
            )
        )
        < 3500
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.tuples(KEYS, KEYS)), st.lists(st.tuples(KEYS, KEYS)), st.integers(1, 6)
)
def test_every_row_is_read_once_even_if_inserted_after_partitioning(
    initial_rows, new_rows, n_partitions
):
    for name, rows in {
        "counted": initial_rows,
        "later": initial_rows + new_rows,
    }.items():
        columns = [pa.array([row[i] for row in rows], pa.int64()) for i in (0, 1)]
        duckdb.register(name, pa.table(columns, ["k", "v"]))
    count_rows_per_predicate(
        "later",
        build_range_predicates(fetch, "counted", SplitKey("k", ["v"]), n_partitions),
    )


@pytest.fixture
def register(spark):
    return make_named_register(spark, [(i, f"Firm {i}") for i in range(9)])


def write_between_ranges(monkeypatch, statements) -> None:
    """Patch reads of name_entries to commit a write between the first partition and the rest."""
    original_read = Database.read

    def read_with_concurrent_write(database, spark, table, predicates):
        if table != "name_entries" or not (statement := next(statements, None)):
            return original_read(database, spark, table, predicates)
        first_partition_df = materialize(
            original_read(database, spark, table, predicates[:1])
        )
        with database.transaction(spark) as txn:
            txn.execute(statement)
        return first_partition_df.union(
            original_read(database, spark, table, predicates[1:])
        )

    monkeypatch.setattr(Database, "read", read_with_concurrent_write)


def test_rows_moved_between_partitions_are_not_lost_or_duplicated(
    spark, new_database, register, monkeypatch, tmp_path
):
    source = populate_database(spark, new_database(), register)
    swap_sql = (
        "UPDATE name_entries SET entry_id = 8 - entry_id WHERE entry_id IN (0, 8)"
    )
    write_between_ranges(monkeypatch, iter([swap_sql]))
    extract_register(source, TableStore(spark, str(tmp_path)))
    extracted = open_register(spark, str(tmp_path))
    assert collect_sorted_tuples(extracted.name_entries.select("name")) == [
        (f"Firm {i}",) for i in range(9)
    ]
    for name, df in scan_database(spark, source).tables().items():
        assert_same_rows(extracted.tables()[name], df)


def test_extract_fails_when_source_keeps_changing(
    spark, new_database, register, monkeypatch, tmp_path
):
    source = populate_database(spark, new_database(), register)
    store = TableStore(spark, str(tmp_path))
    monkeypatch.setattr(extract, "MAX_PASSES", 3)
    update_statements = (f"UPDATE name_entries SET name = 'Name {i}'" for i in count())
    write_between_ranges(monkeypatch, update_statements)
    with pytest.raises(SourceError, match="kept changing"):
        extract_register(source, store)
    assert not store.current().tables


def test_postgresql_readers_share_snapshot_held_open_until_reads_finish(
    spark, register
):
    jdbc_properties = {
        "sessionInitStatement": "SET search_path = history",
        "fetchsize": "0",
    }
    source = populate_database(
        spark, FakeDatabase(properties=jdbc_properties), register
    )
    source.log.clear()
    assert_same_rows(open_register(spark, source).name_entries, register.name_entries)
    isolation_sql = "SET TRANSACTION ISOLATION LEVEL REPEATABLE READ, READ ONLY"
    assert source.log[:2] == ["BEGIN", isolation_sql] and source.log[-1] == "COMMIT"
    assert all(
        re.match("BEGIN|COMMIT|SET|SELECT", statement) for statement in source.log
    )
    assert len(source.reads) == len(schemas.REGISTER_SCHEMAS)
    init_sql = f"{isolation_sql}; SET TRANSACTION SNAPSHOT '{SNAPSHOT_ID}'; SET search_path = history"
    assert all(
        options["sessionInitStatement"] == init_sql and int(options["fetchsize"])
        for options in source.reads
    )


def test_filter_with_or_clause_selects_each_row_once(spark, register):
    source = populate_database(spark, FakeDatabase(), register)
    filtered = scan_database(
        spark, source, {"name_entries": "entry_id < 2 OR entry_id > 6"}
    )
    assert collect_sorted_tuples(filtered.name_entries.select("entry_id")) == [
        (0,),
        (1,),
        (7,),
        (8,),
    ]


def test_source_table_with_missing_column_is_rejected(spark, register):
    source = populate_database(spark, FakeDatabase(), register)
    source.engine.execute("ALTER TABLE organizations DROP COLUMN terminated_on")
    with pytest.raises(
        SourceError, match="organizations lacks the columns terminated_on"
    ):
        scan_database(spark, source)
