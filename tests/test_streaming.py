import shutil
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from firmroll.plans import streams, streams_sql
from firmroll.publishing.file_target import FileTarget
from firmroll.session import MAX_DICTIONARY_BYTES
from firmroll.sources.dictionaries import load_dictionary
from firmroll.sources.scratch import resolve_scratch_root
from firmroll.sources.store import TableStore
from firmroll.sources.tables import stream_table
from firmroll.streaming import feed
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    append_table_file,
    run_sql,
    collect_sorted_tuples,
    utc,
    write_tables,
)

STREAMED_TABLES = {
    "stream_company_upsert": ["company_feed"],
    "stream_keyword_cache": ["company_feed"],
    "stream_load_progress": ["company_feed"],
    "stream_segment_trends": ["company_feed"],
    "stream_filing_sessions": ["activity_entries"],
    "stream_rename_and_move": ["name_entries", "address_entries"],
    "stream_company_profiles": [
        "identifier_entries",
        "name_entries",
        "address_entries",
        "activity_entries",
    ],
}


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure("spark.sql.shuffle.partitions", 2)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_output_is_unaffected_by_late_rows_restarts_and_batch_replay(
    spark, tmp_path, monkeypatch, name
):
    tables = make_edge_case_tables(seed=2)
    streamed = STREAMED_TABLES[name]
    folder = write_tables(
        tmp_path / "in", tables | {t: tables[t][0::3] for t in streamed}
    )
    original_update = TableStore.update

    def run_stream():
        return getattr(streams, name)(spark, folder, output=f"{tmp_path}/out")

    def append_input(part: int) -> None:
        for table in streamed:
            append_table_file(folder, table, tables[table][part::3])

    def fail_after_second_batch(store, update_fn):
        version = original_update(store, update_fn)
        if 1 in version.notes.get("batches", {}).values():
            raise RuntimeError("stopped before Spark could record the batch")
        return version

    run_stream()
    append_input(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "update", fail_after_second_batch)
        run_stream()
    append_input(2)
    assert_same_rows(run_stream(), run_sql(folder, getattr(streams_sql, name.upper())))


def test_late_entry_merges_two_filing_sessions(spark, tmp_path):
    start = utc(2025, 6, 1)

    def ingest_and_collect_sessions(*minutes: float) -> list[tuple]:
        timestamps = [start + timedelta(minutes=offset) for offset in minutes]
        entries = [
            {"organization_id": 1, "updated_at": timestamp} for timestamp in timestamps
        ]
        append_table_file(tmp_path, "activity_entries", entries)
        sessions = streams.stream_filing_sessions(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
        return sorted(
            ((first_at - start) / timedelta(minutes=1), n_entries)
            for first_at, n_entries in collect_sorted_tuples(
                sessions.select("first_at", "n_entries")
            )
        )

    assert ingest_and_collect_sessions(0, 60, 90.5) == [(0, 1), (60, 1), (90.5, 1)]
    assert ingest_and_collect_sessions(30, -30) == [(-30, 4), (90.5, 1)]


def test_query_with_trigger_interval_keeps_running(spark, tmp_path):
    row = {
        "seq": 1,
        "ico": "1",
        "business_name": "Hotel",
        "sent_at": utc(2025, 6, 1, 8, 59),
    }
    append_table_file(tmp_path, "company_feed", [row])
    store = TableStore(spark, f"{tmp_path}/out")
    stream_df = stream_table(spark, str(tmp_path), "company_feed")
    query = feed.track_progress(stream_df, store, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        append_table_file(tmp_path, "company_feed", [row, row | {"seq": 2, "ico": ""}])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(store.current().read(feed.PROGRESS_TABLE)) == [
        (utc(2025, 6, 1, 8), 3, 1, 1, 1)
    ]


def test_query_with_missing_checkpoint_fails_instead_of_skipping_rows(spark, tmp_path):
    row = {"seq": 1, "ico": "1", "business_name": "Hotel", "sent_at": utc(2025, 6, 1)}
    append_table_file(tmp_path, "company_feed", [row])
    streams.stream_load_progress(spark, str(tmp_path), f"{tmp_path}/out")
    ignore_checkpoints = shutil.ignore_patterns("checkpoints")
    shutil.copytree(tmp_path / "out", tmp_path / "restored", ignore=ignore_checkpoints)
    append_table_file(tmp_path, "company_feed", [row | {"seq": 2}])
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        streams.stream_load_progress(spark, str(tmp_path), f"{tmp_path}/restored")


def test_join_based_tagging_cleans_up_scratch_tables(
    spark, configure, awkward, tmp_path
):
    configure(MAX_DICTIONARY_BYTES, 10)
    dictionary = load_dictionary(spark, awkward)
    target = FileTarget(spark, f"{tmp_path}/out")
    before = set(Path(resolve_scratch_root(spark)).iterdir())
    for seq in range(3):
        append_table_file(tmp_path, "company_feed", [(seq, str(seq), "Hotel")])
        stream_df = stream_table(spark, str(tmp_path), "company_feed")
        feed.start_keyword_upserts(stream_df, dictionary, target).awaitTermination()
    assert (
        collect_sorted_tuples(target.read("company_cache").select("keywords"))
        == [(["lodging"],)] * 3
    )
    assert set(Path(resolve_scratch_root(spark)).iterdir()) == before
