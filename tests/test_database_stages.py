"""Tests for concurrent runs against one target database. Contact data is synthetic."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from firmroll import schemas
from firmroll.errors import AlreadyMergedError, SlotStateError, WriteConflictError
from firmroll.operators.loading import to_slot_rows
from firmroll.publishing.database_stages import KEYWORDS
from firmroll.publishing.database_target import DatabaseTarget
from firmroll.publishing.refresh import load_slot, publish
from firmroll.publishing.statements import POSTGRESQL
from firmroll.sources.dictionaries import load_dictionary
from firmroll.sources.jdbc import Database
from firmroll.sources.scratch import materialize
from tests.stand_in import SNAPSHOT_ID, FakeDatabase
from tests.support import make_df, collect_sorted_tuples, utc

DAY_1, DAY_2, DAY_3, DAY_4 = (utc(2025, 7, day) for day in (1, 2, 3, 4))
EMAIL = "office@firm.example"


@pytest.fixture(scope="module")
def dictionary(spark, awkward):
    return load_dictionary(spark, awkward)


@pytest.fixture(params=["derby", "postgresql"])
def runs(spark, request, new_database, dictionary):
    """Provide a target with two companies and their contacts in live slot B, plus test helpers."""
    database = new_database() if request.param == "derby" else FakeDatabase()
    target = DatabaseTarget(spark, database)

    def make_companies_df(names_by_ico: dict[str, str]):
        df = make_df(
            spark, "company_feed", [(1, *company) for company in names_by_ico.items()]
        )
        return df.withColumnRenamed("seq", "n_rows")

    def execute(statement: str) -> None:
        with database.transaction(spark) as txn:
            txn.execute(statement)

    def stage_rollout(*icos: str):
        keywords_df = make_df(
            spark, schemas.STAGE_SCHEMA, [(ico, ["new"]) for ico in icos]
        )
        return target.stage_sync(keywords_df, target.read_active_snapshot())

    runs = SimpleNamespace(
        database=database,
        target=target,
        companies=make_companies_df,
        execute=execute,
        rollout=stage_rollout,
        load=lambda slot, names_by_ico: load_slot(
            make_companies_df(names_by_ico), dictionary, target, slot, DAY_1
        ),
        served=lambda *columns: collect_sorted_tuples(
            target.read_active_snapshot().served().select("ico", *columns)
        ),
    )
    target.init_snapshot_tables(DAY_1)
    publish(target, runs.load("B", {"1": "Hotel", "2": "Shop"}), DAY_1)
    execute(f"UPDATE company_cache SET email = '{EMAIL}'")
    return runs


def test_interleaved_stages_are_isolated_until_merged(spark, runs):
    target = runs.target
    columns = ("business_name", "email", "keywords", "updated_at")
    before = runs.served(*columns)
    rollout = runs.rollout("1", "2")
    upsert = target.stage_upsert(runs.companies({"2": "Renamed", "3": "Added"}))
    abandoned = target.stage_upsert(runs.companies({"1": "Never", "4": "Never"}))
    load = runs.load("A", {"1": "Auto", "5": "Hotel"})
    empty_stage = target.stages.open(KEYWORDS)
    target.stages.abandon(abandoned.stage_id)
    assert runs.served(*columns) == before

    target.finish_sync(rollout.stage_id, DAY_2)
    target.finish_upsert(upsert.stage_id, DAY_3)
    assert runs.served(*columns) == [
        ("1", "Hotel", EMAIL, ["new"], DAY_2),
        ("2", "Renamed", EMAIL, ["new"], DAY_2),
        ("3", "Added", None, None, None),
    ]
    publish(target, load, DAY_4)
    assert runs.served(*columns) == [
        ("1", "Auto", EMAIL, ["automotive"], DAY_4),
        ("5", "Hotel", None, ["lodging"], DAY_4),
    ]
    assert target.stages.listed() == [empty_stage]
    with runs.database.transaction(spark) as txn:
        assert not any(
            txn.has_table(target.stages.table(s)) for s in (rollout, upsert, abandoned)
        )


def test_incomplete_stage_is_rejected_without_deleting_contacts(runs):
    target = runs.target
    unpopulated = target.stages.open(KEYWORDS)
    truncated = runs.rollout("1", "2")
    abandoned = runs.rollout("1", "2")
    runs.execute(f"DELETE FROM {target.stages.table(truncated)}")
    target.stages.abandon(abandoned.stage_id)
    for stage in (unpopulated, truncated, abandoned):
        with pytest.raises(WriteConflictError):
            target.finish_sync(stage.stage_id, DAY_2)
    assert runs.served("email", "updated_at") == [
        ("1", EMAIL, DAY_1),
        ("2", EMAIL, DAY_1),
    ]
    assert target.stages.listed() == []


def test_stale_runs_apply_to_live_slot_or_are_rejected(runs):
    target = runs.target
    rollout = runs.rollout("1", "2")
    target.upsert_companies("B", runs.companies({"3": "Added"}), DAY_2)
    runs.execute(f"INSERT INTO company_cache (ico, email) VALUES ('3', '{EMAIL}')")
    with pytest.raises(WriteConflictError):
        target.finish_sync(rollout.stage_id, DAY_2)

    upsert = target.stage_upsert(runs.companies({"4": "Late"}))
    stale_load = runs.load("A", {"9": "Lost"})
    latest_load = runs.load("A", {"3": "Hotel"})
    with pytest.raises(WriteConflictError):
        publish(target, stale_load, DAY_3)
    publish(target, latest_load, DAY_3)
    with pytest.raises(SlotStateError):
        target.write_companies(
            stale_load, to_slot_rows(runs.companies({"9": "Lost"}), DAY_3)
        )
    target.finish_upsert(upsert.stage_id, DAY_4)
    assert runs.served("slot", "email") == [("3", "A", EMAIL), ("4", "A", None)]
    assert target.stages.listed() == []


@pytest.mark.parametrize("runs", ["derby"], indirect=True)
def test_concurrent_upserts_are_serialized(runs):
    def finish_upsert(stage) -> None:
        runs.target.finish_upsert(stage.stage_id, DAY_2)

    stages = [
        runs.target.stage_upsert(runs.companies({"8": name, "9": name}))
        for name in "abcd"
    ]
    with ThreadPoolExecutor(len(stages)) as pool:
        list(pool.map(finish_upsert, stages))
    (_, first_name), (_, second_name) = runs.served("business_name")[2:]
    assert first_name == second_name


@pytest.mark.parametrize("runs", ["derby"], indirect=True)
@pytest.mark.parametrize("table", ["company_cache", "companies_b"])
def test_reader_never_sees_partial_rollout_or_upsert(runs, monkeypatch, table):
    target, original_read = runs.target, Database.read
    rollout = runs.rollout("1", "2")
    pending_upserts = [
        target.stage_upsert(runs.companies({"1": "Renamed", "2": "Renamed"}))
    ]

    def read_with_concurrent_write(database, spark, name, predicates):
        if name != table or not pending_upserts:
            return original_read(database, spark, name, predicates)
        first_partition_df = materialize(
            original_read(database, spark, name, ["ico = '1'"])
        )
        target.finish_sync(rollout.stage_id, DAY_2)
        target.finish_upsert(pending_upserts.pop().stage_id, DAY_2)
        return first_partition_df.union(
            original_read(database, spark, name, ["ico > '1'"])
        )

    monkeypatch.setattr(Database, "read", read_with_concurrent_write)
    assert runs.served("business_name", "keywords") == [
        (ico, "Renamed", ["new"]) for ico in "12"
    ]


@pytest.mark.parametrize("runs", ["postgresql"], indirect=True)
def test_postgresql_target_is_read_from_single_snapshot(runs):
    assert runs.served("email") == [("1", EMAIL), ("2", EMAIL)]
    assert [
        SNAPSHOT_ID in options["sessionInitStatement"]
        for options in runs.database.reads
    ] == [True] * 2


def test_repeated_merge_changes_nothing_and_raises_distinct_error(runs):
    target = runs.target
    merged, abandoned = (
        target.stage_upsert(runs.companies({"1": name})) for name in "ab"
    )
    target.finish_upsert(merged.stage_id, DAY_2)
    target.stages.abandon(abandoned.stage_id)
    runs.execute("UPDATE companies_b SET business_name = 'Later' WHERE ico = '1'")
    for stage, expected_error in [
        (merged, AlreadyMergedError),
        (abandoned, WriteConflictError),
    ]:
        with pytest.raises(WriteConflictError) as exc_info:
            target.finish_upsert(stage.stage_id, DAY_3)
        assert exc_info.type is expected_error
    assert runs.served("business_name") == [("1", "Later"), ("2", "Shop")]


def test_long_stage_name_keeps_id_within_postgresql_identifier_limit(spark):
    database = FakeDatabase(
        table_names={KEYWORDS: "main.keywords_of_the_companies_that_are_loaded"}
    )
    stage = DatabaseTarget(spark, database).stage_sync(
        make_df(spark, schemas.STAGE_SCHEMA, [("1", [])])
    )
    _, _, index, _, table, _ = [sql for sql in database.log if "CREATE INDEX" in sql][
        -1
    ].split()
    assert table.startswith("main.") and table.endswith(stage.stage_id.replace("-", ""))
    assert len(table.removeprefix("main.")) < len(index) <= 63


@pytest.mark.parametrize("runs", ["postgresql"], indirect=True)
def test_postgresql_publish_locks_validates_and_writes_in_one_transaction(runs):
    load = runs.load("A", {"1": "Auto"})
    log = runs.database.log
    staging_table = f"keyword_stage_{load.batch_id.replace('-', '')}"
    assert (
        f"CREATE TABLE {staging_table} (ico text, keywords text[])" in log
        and f"ANALYZE {staging_table}" in log
    )
    log.clear()
    publish(runs.target, load, DAY_2)
    statements = iter(log[: log.index("COMMIT")])
    for prefix in [
        "UPDATE companies_a SET is_active = is_active",
        "UPDATE companies_b SET is_active = is_active",
        f"SELECT COUNT(*) FROM {staging_table}",
        "UPDATE companies_a SET is_active = ?, batch_id = ?, row_count = ?, loaded_at = ?",
        "UPDATE companies_b SET is_active = ?, updated_at = ? WHERE",
        "LOCK TABLE company_cache IN EXCLUSIVE MODE",
        f"DELETE FROM company_cache AS stored WHERE NOT EXISTS (SELECT * FROM {staging_table} ",
        "UPDATE company_cache AS stored SET updated_at = CAST(? AS timestamp with time zone)",
        "INSERT INTO company_cache (ico, keywords, created_at, updated_at) SELECT",
    ]:
        assert any(statement.startswith(prefix) for statement in statements), prefix


def test_postgresql_cache_ddl_defines_column_defaults(spark):
    assert POSTGRESQL.create_cache("cache") == (
        "CREATE TABLE cache (ico text NOT NULL, email text, phone text, "
        "keywords text[] NOT NULL DEFAULT '{}', "
        "created_at timestamp with time zone NOT NULL DEFAULT CURRENT_TIMESTAMP, "
        "updated_at timestamp with time zone NOT NULL DEFAULT CURRENT_TIMESTAMP, PRIMARY KEY (ico))"
    )
