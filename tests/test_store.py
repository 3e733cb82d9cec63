from datetime import timedelta
from functools import partial
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from firmroll.concurrency import MAX_ATTEMPTS, retry_on_conflict, run_concurrently
from firmroll.errors import ConfigurationError, SourceError, WriteConflictError
from firmroll.plans.segments import segment_contact_export
from firmroll.session import STATE_BUCKETS
from firmroll.sources.buckets import BucketedTable
from firmroll.sources.files import HadoopFileSystem
from firmroll.sources.scratch import (
    Scratch,
    materialize,
    scratch_scope,
    resolve_scratch_root,
)
from firmroll.sources.store import TableStore
from firmroll.sources.tables import read_table
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    collect_sorted_tuples,
)

ROWS = "key int, value int"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_failed_update_leaves_all_tables_unchanged(spark, store):
    store.save("first", make_df(spark, ROWS, [(1, 1)]))

    def fail_before_commit(version):
        version.replace("first", make_df(spark, ROWS, [(2, 2)]))
        version.create("second", ROWS)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        store.update(fail_before_commit)
    assert collect_sorted_tuples(store.current().read("first")) == [(1, 1)]
    with pytest.raises(SourceError):
        store.current().read("second")
    assert len(store.superseded_folders(min_age=timedelta(0))) == 1
    assert not store.superseded_folders()


@pytest.mark.parametrize("has_strict_rename", [True, False])
def test_create_once_does_not_overwrite_existing_file(
    spark, tmp_path, request, has_strict_rename
):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    key = "fs.AbstractFileSystem.file.impl"
    if not has_strict_rename:
        request.addfinalizer(partial(conf.set, key, conf.get(key)))
        conf.unset(key)
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = f"file://{tmp_path}/note"
    assert [fs.create_once(path, text) for text in ("prvý", "second")] == [True, False]
    assert fs.read_text(path) == "prvý"
    assert fs.names(str(tmp_path)) == ["note"]


def test_reader_keeps_its_snapshot_after_update(spark, store):
    snapshot_df = store.save("table", make_df(spark, ROWS, [(1, 1)]))
    store.update(lambda version: version.clear("table", ROWS))
    assert collect_sorted_tuples(snapshot_df) == [(1, 1)]
    assert store.current().read("table").isEmpty()


def test_conflicting_update_is_rejected_and_can_be_retried(spark, store):
    concurrent_store = TableStore(spark, store.root)

    def increment(version):
        version.notes["n"] = version.notes.get("n", 0) + 1

    def force_conflict(version):
        concurrent_store.update(increment)
        increment(version)

    with pytest.raises(WriteConflictError):
        store.update(force_conflict)
    committed = retry_on_conflict(
        store.update, lambda v: force_conflict(v) if v.number == 1 else increment(v)
    )
    assert committed.notes == {"n": 3}
    with pytest.raises(WriteConflictError):
        retry_on_conflict(store.update, force_conflict)
    assert store.current().number == store.current().notes["n"] == 3 + MAX_ATTEMPTS


def test_upserts_and_appends_preserve_rows_when_bucket_count_changes(
    spark, store, configure
):
    table = BucketedTable("table", ["key"])
    log = BucketedTable("log", ["key"])
    rng, expected, appended = Random(1), {20: 0}, []
    store.save("table", make_df(spark, ROWS, expected.items()))
    store.create("log", ROWS)
    for step, n_buckets in enumerate([3, 3, 3, 5, 5]):
        configure(STATE_BUCKETS, n_buckets)
        upserts = [(key, step) for key in rng.sample(range(8), 3)]
        df = make_df(spark, ROWS, upserts)
        store.update(
            lambda version: (log.append(version, df), table.upsert(version, df))
        )
        appended, expected = appended + upserts, expected | dict(upserts)
    assert_same_rows(store.current().read("table"), list(expected.items()))
    assert_same_rows(store.current().read("log"), appended)
    subset_df = table.read(store.current(), make_df(spark, "key int", zip(range(4))))
    assert_same_rows(
        subset_df, [(key, value) for key, value in expected.items() if key < 4]
    )


def test_single_key_read_and_upsert_touch_one_bucket(spark, store):
    table = BucketedTable("table", ["key"])
    update_df = make_df(spark, ROWS, [(7, -1)])
    initial_df = make_df(spark, ROWS, enumerate(range(99)))
    before = (
        store.update(lambda version: table.replace(version, initial_df))
        .tables["table"]
        .folders
    )
    assert len(table.read(store.current(), update_df).inputFiles()) == 1
    after = (
        store.update(lambda version: table.upsert(version, update_df))
        .tables["table"]
        .folders
    )
    [replaced] = set(before) - set(after)
    assert store.superseded_folders(min_age=timedelta(0)) == [store.data_path(replaced)]
    assert store.current().read("table").count() == 99


def test_append_of_many_keys_writes_only_new_rows(spark, store):
    log = BucketedTable("log", ["key"])
    initial_df, new_df = (
        make_df(spark, ROWS, [(key, n) for key in range(1000)]) for n in (1, 2)
    )
    before = store.update(lambda version: log.replace(version, initial_df)).read("log")
    after = store.update(lambda version: log.append(version, new_df)).read("log")
    assert set(before.inputFiles()) < set(after.inputFiles())
    assert_same_rows(
        spark.read.parquet(*set(after.inputFiles()) - set(before.inputFiles())), new_df
    )
    assert collect_sorted_tuples(
        log.read(store.current(), make_df(spark, "key int", [(7,)]))
    ) == [(7, 1), (7, 2)]


def test_direct_parquet_read_returns_only_latest_export(
    spark, tmp_path, sample, awkward
):
    segment_contact_export(spark, sample, str(tmp_path))
    exported = segment_contact_export(spark, awkward, str(tmp_path))
    assert_same_rows(exported, segment_contact_export(spark, awkward))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/contact_lists").drop("segment"), exported
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True), exported
    )
    partitions = {path.name for path in tmp_path.glob("contact_lists/segment=*")}
    assert "segment=retail" in partitions
    assert len(partitions) == exported.select("label").distinct().count()


def test_read_table_rejects_parquet_with_missing_column(spark, tmp_path):
    folder = tmp_path / "with space"
    folder.mkdir()
    partial_table = make_arrow_table("organizations", [(1,)]).drop("terminated_on")
    pq.write_table(partial_table, folder / "organizations.parquet")
    with pytest.raises(SourceError, match="lacks the columns terminated_on"):
        read_table(spark, str(folder), "organizations")


def test_scratch_scope_cleans_up_tables_materialized_by_its_threads(spark):
    before = set(Path(resolve_scratch_root(spark)).iterdir())
    with scratch_scope(spark):
        tables = run_concurrently(spark, *[partial(materialize, spark.range(3))] * 2)
        assert [table.count() for table in tables] == [3, 3]
    assert set(Path(resolve_scratch_root(spark)).iterdir()) == before


def test_scratch_tables_use_shared_root_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
        assert scratch.path.startswith(resolve_scratch_root(spark))
        assert Path(scratch.path).exists()
    assert not Path(scratch.path).exists()


def test_cluster_requires_shared_scratch_root():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    local_conf = {"spark.sql.warehouse.dir": "file:/warehouse"}
    with pytest.raises(ConfigurationError):
        resolve_scratch_root(SimpleNamespace(conf=local_conf, sparkContext=context))
    for setting in ("spark.checkpoint.dir", "spark.sql.warehouse.dir"):
        shared_conf = local_conf | {setting: "hdfs:///shared"}
        assert (
            resolve_scratch_root(
                SimpleNamespace(conf=shared_conf, sparkContext=context)
            )
            == "hdfs:///shared"
        )
