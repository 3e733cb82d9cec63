from random import Random

import pyarrow as pa
import pytest

from firmroll.llm import queries, queries_sql, substring_dedup
from firmroll.llm.substring_dedup import (
    _extract_runs,
    _prepare_runs_for_shuffle,
    _find_shared_runs,
    remove_repeats,
)
from firmroll.sources.scratch import materialize
from tests.llm.support import (
    documents,
    collect_and_check_passthrough,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


def deduplicate_brute_force(rows: list[tuple], window: int) -> list[tuple]:
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text, *_ in rows]
    first_doc_by_window, results = {}, []
    for doc_id, words in sorted(
        tokenized_docs, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        removed_positions = set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if (
                first_doc_by_window.setdefault(
                    " ".join(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), remaining_words))
    return sorted(results, key=repr)


def outcome(rows: list[dict]) -> list[tuple]:
    results = (
        (r["doc_id"], r["n_words"], r["n_removed"], split_words(r["text"]))
        for r in rows
    )
    return sorted(results, key=repr)


@pytest.mark.parametrize(
    ("window", "minimiser_words", "max_bucket_windows"),
    [(9, 2, 10**6), (9, 3, 60), (9, 1, 0), (5, 8, 10**6), (1, 1, 10**6)],
)
def test_matches_brute_force_for_any_bucketing(
    spark, window, minimiser_words, max_bucket_windows
):
    rng = Random(window)
    texts = [" ".join(rng.choices("aabč", k=rng.randrange(70))) for _ in range(80)]
    texts += texts[:1] * 40 + [
        "x y " * 20 + f"gap{n} " * n + "x y " * 9 for n in range(12)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs_df = documents(spark, rows).repartition(5)
    deduped_df = remove_repeats(docs_df, window, minimiser_words, max_bucket_windows)
    assert outcome(collect_dicts(deduped_df)) == deduplicate_brute_force(rows, window)


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    original_string_hashes = substring_dedup.string_hashes
    monkeypatch.setattr(
        substring_dedup,
        "string_hashes",
        lambda words: original_string_hashes(words) % 2,
    )
    monkeypatch.setattr(substring_dedup, "xxh3_64_intdigest", lambda data: 0)
    rng = Random(1)
    rows = [(n, " ".join(rng.choices("abcd", k=30))) for n in range(60)]
    assert outcome(
        collect_dicts(remove_repeats(documents(spark, rows), 6, 3, 300))
    ) == deduplicate_brute_force(rows, 6)


def test_removes_passage_only_from_later_documents_and_preserves_whitespace(spark):
    rows = [
        (2, "Intro:\na b\tc d\nEnd.\n\nx y z"),
        (1, "a b c d x y x y z x y z"),
        (3, "a b"),
    ]
    deduped_df = remove_repeats(documents(spark, rows), window=3).select(
        "doc_id", "text", "removed"
    )
    assert collect_sorted_tuples(deduped_df) == [
        (1, "a b c d x y x y z x y z", []),
        (2, "Intro:\nEnd.", [{"start": 1, "end": 5}, {"start": 6, "end": 9}]),
        (3, "a b", []),
    ]


def test_windows_are_merged_into_far_fewer_runs():
    [runs] = substring_dedup._find_runs(
        pa.array([make_prose(Random(1), 10_049)]), 50, 8
    ).to_pylist()
    assert sum(run["n_windows"] for run in runs) == 10_000 and len(runs) < 600


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "removed", "n_words"
    )
    rows = collect_and_check_passthrough(remove_repeats(docs_df))
    assert outcome(rows) == deduplicate_brute_force(make_edge_case_rows(), 50)
    assert [row["text"] for row in rows if row["doc_id"] == 1] == [None]
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_repeated_passages_query_matches_reference_sql(spark, sample):
    expected = run_sql(sample, queries_sql.REPEATED_PASSAGES)
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(queries.repeated_passages(spark, sample), expected)


def test_retried_task_shuffles_same_rows_regardless_of_input_order(spark):
    passage = make_prose(Random(3), 80)
    rows = [(doc_id, f"{passage} end{doc_id}", "xx", "a") for doc_id in range(6)]
    runs_df = _extract_runs(documents(spark, rows), window=50, minimiser_words=8)
    shared_runs_df = materialize(
        _find_shared_runs(runs_df, max_bucket_windows=1000)
    ).hint("broadcast")
    first_output, retry_output = (
        sorted(
            map(
                repr,
                _prepare_runs_for_shuffle(
                    documents(spark, input_rows).coalesce(1), shared_runs_df, 50
                ).collect(),
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert first_output == retry_output != []
