from pathlib import Path
from random import Random

import pytest
from pyspark import TaskContext

import corpus_pipeline
from firmroll.sources.scratch import materialize, resolve_scratch_root
from tests.llm.support import (
    documents,
    collect_and_check_passthrough,
    make_edge_case_rows,
    make_prose,
    make_corrupted_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df

RANDOM = Random(1)
ITEM = make_prose(RANDOM, 30)
PASSAGE = make_prose(RANDOM, 60)
TEXTS = [
    make_prose(RANDOM, 60 + n) if n % 3 else make_corrupted_prose(RANDOM, n, 60 + n)
    for n in range(120)
]
LONG = make_prose(RANDOM, 2000)
OWN = make_prose(RANDOM, 200)
INJECTED_DOCS = {
    200: TEXTS[1],
    201: LONG,
    202: f"{LONG} more",
    203: f"{make_prose(RANDOM, 200)} {PASSAGE}",
    204: f"{OWN}\n{PASSAGE}",
    205: PASSAGE,
    206: f"{make_prose(RANDOM, 100)} {ITEM}",
}
CLEAN_DOC_IDS = {n for n in range(120) if n % 3}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = dict(enumerate(TEXTS)) | INJECTED_DOCS
    rows = [
        (doc_id, text, "xx", f"s{doc_id % 2}", len(text))
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in CLEAN_DOC_IDS)) for doc_id in range(len(TEXTS))]
    tables = {
        "documents": documents(spark, rows),
        "labels": make_df(spark, "doc_id long, quality int", labels),
        "benchmark": make_df(spark, "item_id long, text string", [(1, ITEM)]),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{path}/{name}.parquet")
    return path


def run_stages(spark, docs, folder: str) -> list[list[dict]]:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = materialize(stage(spark, docs, folder))
        assert docs.drop("copy").dtypes == input_df.drop("copy").dtypes
        results.append(collect_and_check_passthrough(docs))
    return results


def test_each_stage_removes_only_expected_content(spark, folder):
    docs = with_conflicting_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    *filter_outputs, mixed_rows = run_stages(spark, docs, folder)
    expected_ids = CLEAN_DOC_IDS | INJECTED_DOCS.keys()
    for rows, dropped_ids in zip(filter_outputs, [set(), {200, 202}, {205}, {206}]):
        expected_ids -= dropped_ids
        assert sorted(row["doc_id"] for row in rows) == sorted(expected_ids)
    texts = dict(enumerate(TEXTS)) | INJECTED_DOCS | {204: OWN}
    assert all(
        (r["text"], r["n_chars"]) == (t := texts[r["doc_id"]], len(t))
        for r in filter_outputs[-1]
    )
    word_counts = [
        sum(len(r["text"].split()) for r in mixed_rows if r["source"] == s)
        for s in ("s0", "s1")
    ]
    assert word_counts[1] / word_counts[0] == pytest.approx(2, rel=0.35)
    assert len({(row["doc_id"], row["copy"]) for row in mixed_rows}) == len(mixed_rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, folder, name, stage
):
    result_columns = [
        "score",
        "fingerprint",
        "n_removed",
        "contaminated",
        "copies",
        "copy",
    ]
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), *result_columns
    )
    rows = collect_and_check_passthrough(stage(spark, docs, folder))
    assert 6 in {row["doc_id"] for row in rows}
    assert all(row[column] == "mine" for row in rows for column in result_columns)
    empty_df = documents(spark, []).drop("lang", "n_chars")
    assert stage(
        spark, empty_df.drop(*["source"] * (name != "source_mixing")), folder
    ).isEmpty()


def test_task_retries_preserve_output_and_run_cleans_up_intermediates(spark, folder):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    paths_before = set(Path(resolve_scratch_root(spark)).iterdir())
    expected = corpus_pipeline.run(spark, folder)
    assert len(set(Path(resolve_scratch_root(spark)).iterdir()) - paths_before) == 1
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        flaky_df = docs.coalesce(2).mapInArrow(fail_on_first_attempt, docs.schema)
        docs = materialize(stage(spark, flaky_df, folder))
    assert_same_rows(docs, expected)
