import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from firmroll.errors import ConfigurationError
from firmroll.plans.tagging_sql import COMPANY_KEYWORDS
from firmroll.publishing.database_target import DatabaseTarget
from firmroll.publishing.refresh import (
    load_standby,
    open_register,
    publish,
    refresh,
    refresh_snapshot,
)
from firmroll.publishing.target import get_live_slot
from firmroll.sources.dictionaries import load_dictionary
from firmroll.sources.extract import scan_database
from firmroll.sources.jdbc import Database, Transaction
from firmroll.sources.tables import scan_registry
from tests.support import (
    assert_same_rows,
    populate_database,
    make_named_register,
    run_sql,
    collect_sorted_tuples,
    utc,
)

NOW = utc(2025, 7, 1)


def test_refresh_preserves_values_from_source_to_target_database(
    spark, new_database, awkward
):
    register = scan_registry(spark, awkward)
    source = new_database(table_names={"name_entries": "history.names"})
    populate_database(spark, source, register)
    for name, df in scan_database(spark, source).tables().items():
        assert_same_rows(df, register.tables()[name])
    for name, df in open_register(spark, source).tables().items():
        assert df.inputFiles(), f"{name} would be fetched from the database again"

    target = new_database(table_names={"company_cache": "serving.contacts"})
    refresh(spark, source, target, dictionaries=awkward)
    expected = run_sql(awkward, COMPANY_KEYWORDS).drop("organization_id")
    served_df = DatabaseTarget(spark, target).read_active_snapshot().served()
    assert_same_rows(served_df.select(*expected.schema.names), expected)


def test_rows_inserted_by_retried_task_are_deduplicated(
    spark, new_database, awkward, monkeypatch
):
    original_append = Database.append
    retried_tables = set()

    def append_with_duplicates(database, table, df):
        original_append(database, table, df)
        if table not in retried_tables:
            retried_tables.add(table)
            original_append(database, table, df.filter(F.col("ico") < "00000003"))

    monkeypatch.setattr(Database, "append", append_with_duplicates)
    target = DatabaseTarget(spark, new_database())
    register = make_named_register(spark, [(i, "ž" * 100_000) for i in range(5)])
    refresh_snapshot(register, load_dictionary(spark, awkward), target)
    served_df = target.read_active_snapshot().served()
    lengths_df = served_df.select(F.col("ico").cast("int"), F.length("business_name"))
    assert collect_sorted_tuples(lengths_df) == [(i, 100_000) for i in range(5)]


def test_failed_publish_rolls_back_flags_and_deletions(
    spark, new_database, awkward, monkeypatch
):
    database = new_database()
    dictionary = load_dictionary(spark, awkward)
    target = DatabaseTarget(spark, database)
    refresh_snapshot(
        make_named_register(spark, [(1, "Hotel")]), dictionary, target, NOW
    )
    load = load_standby(
        make_named_register(spark, [(2, "Bar")]), dictionary, target, NOW
    )
    original_execute = Transaction.execute

    def fail_on_merge(transaction, sql, *parameters):
        if sql.startswith("INSERT INTO company_cache"):
            raise ConnectionError
        return original_execute(transaction, sql, *parameters)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Transaction, "execute", fail_on_merge)
        publish(target, load, NOW)
    assert get_live_slot(target.meta_rows()) == "B"
    assert collect_sorted_tuples(target.read_active_snapshot().cache.select("ico")) == [
        ("00000001",)
    ]

    publish(target, load, NOW)
    target.clear_snapshot("B")
    with database.transaction(spark) as txn:
        assert txn.fetch("SELECT row_type FROM companies_b", limit=2) == [["meta"]]


def test_database_requires_supported_url_and_hides_credentials(spark):
    with pytest.raises(ConfigurationError):
        Database(None)
    with pytest.raises(ConfigurationError):
        DatabaseTarget(spark, Database("jdbc:unknown:x"))
    # Dummy password, used only in this test.
    assert "sesame" not in repr(
        Database("jdbc:derby:x;password=sesame", {"password": "sesame"})
    )


def test_cache_table_applies_defaults_and_enforces_constraints(spark, new_database):
    database = new_database()
    target = DatabaseTarget(spark, database)
    target.create_tables()
    with database.transaction(spark) as txn:
        txn.execute("INSERT INTO company_cache (ico) VALUES ('1'), ('1 ')")
    defaults_df = target.read("company_cache").selectExpr(
        "keywords", "created_at <= updated_at"
    )
    assert collect_sorted_tuples(defaults_df) == [([], True)] * 2
    required_columns = ("keywords", "created_at", "updated_at")
    null_inserts = [f"(ico, {name}) VALUES ('2', NULL)" for name in required_columns]
    for insert_clause in ["(ico) VALUES ('1')", *null_inserts]:
        with pytest.raises(Py4JJavaError), database.transaction(spark) as txn:
            txn.execute(f"INSERT INTO company_cache {insert_clause}")
