import struct
from collections import Counter, defaultdict
from functools import reduce
from random import Random

import pytest
from xxhash import xxh64_intdigest

from firmroll.llm import queries
from firmroll.llm.mixing import assign_round_robin_weights, plan_mix, explode_copies
from tests.llm.support import (
    assert_native,
    documents,
    collect_and_check_passthrough,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_dicts, get_explain_output, make_df

WEIGHTS_SCHEMA = "source string, weight double"


def make_sized_documents(spark, sizes_by_source: dict):
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return documents(
        spark,
        [
            (doc_id, "w " * size, None, source)
            for doc_id, (source, size) in enumerate(rows)
        ],
    )


def group_by_source(rows: list[dict]) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(row)
    return groups


def assert_near_targets(rows: list[dict]) -> None:
    for source_rows in group_by_source(rows).values():
        target, sizes = source_rows[0]["target"], [row["size"] for row in source_rows]
        assert source_rows[0]["source_size"] == sum(sizes)
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert abs(sampled_size - target) < max(sizes) + 1e-6
        assert all(
            abs(row["copies"] - target / sum(sizes)) < 1
            for row in source_rows
            if row["size"]
        )


def spark_xxhash64(*parts: bytes) -> int:
    """Reproduce Spark's multi-column xxhash64, where each value's hash seeds the next."""
    return reduce(lambda seed, part: xxh64_intdigest(part, seed), parts, 42)


def reference_pivotal_rounding(rows: list[dict]) -> Counter:
    """Apply sequential pairwise pivotal rounding to one source that fits in a single block."""

    def draw_uniform(*candidates: dict | None) -> float:
        parts = [struct.pack("<i", 0), struct.pack("<i", len(candidates))]
        for row in filter(None, candidates):
            keys = row["doc_id"], spark_xxhash64(row["text"].encode())
            parts += [*(struct.pack("<Q", key) for key in keys), row["source"].encode()]
        return (spark_xxhash64(*parts) >> 11) / 2**53

    base_copies, fraction = divmod(rows[0]["target"] / rows[0]["source_size"], 1)
    copies = Counter({row["doc_id"]: int(base_copies) for row in rows})
    pivot = rows[0]
    pivot_mass = fraction * rows[0]["size"]
    for candidate in rows[1:]:
        mass = pivot_mass + fraction * candidate["size"]
        gain = min(pivot["size"], mass) - pivot_mass
        loss = min(candidate["size"], mass) - (mass - pivot_mass)
        is_pivot_selected = draw_uniform(pivot, candidate) * (gain + loss) < loss
        selected, other = (
            (pivot, candidate) if is_pivot_selected else (candidate, pivot)
        )
        rounds_up = mass >= selected["size"]
        copies[selected["doc_id"]] += rounds_up
        pivot, pivot_mass = (
            (other, mass - selected["size"]) if rounds_up else (selected, mass)
        )
    copies[pivot["doc_id"]] += draw_uniform(pivot) * pivot["size"] < pivot_mass
    return copies


def test_copies_match_sequential_pivotal_rounding(spark):
    rng = Random(1)
    docs = make_sized_documents(
        spark, {source: rng.choices(range(1, 90), k=40) for source in "abc"}
    )
    rows = collect_dicts(
        plan_mix(docs, assign_round_robin_weights(docs, (1, 2, 3))).orderBy("doc_id")
    )
    total = sum(row["size"] for row in rows)
    for weight, source_rows in enumerate(group_by_source(rows).values(), 1):
        assert source_rows[0]["target"] == pytest.approx(total * weight / 6)
        assert {
            row["doc_id"]: row["copies"] for row in source_rows
        } == reference_pivotal_rounding(source_rows)


@pytest.mark.parametrize("budget_share", [0.4, 0.5])
def test_single_document_sources_meet_budget_even_with_rounding_ties(
    spark, budget_share
):
    docs = make_sized_documents(spark, {f"s{n}": [10] for n in range(2000)})
    plan_df = plan_mix(docs, assign_round_robin_weights(docs, [1]), budget_share)
    copies = [row["copies"] for row in collect_dicts(plan_df)]
    assert sum(copies) / len(copies) == pytest.approx(budget_share, abs=0.04)


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    docs = make_sized_documents(
        spark,
        {"a": [10], "b": [90], "c": [400], "d": [450], "empty": [0], "left": [50]},
    )
    weights = make_df(
        spark,
        WEIGHTS_SCHEMA,
        {"a": 3, "b": 2, "c": 1, "d": 3, "empty": 5, "x": 9}.items(),
    )
    targets = plan_mix(docs, weights).select("source", "target")
    expected = {
        "a": 30.0,
        "b": 270.0,
        "c": 175.0,
        "d": 525.0,
        "empty": 0.0,
        "left": 0.0,
    }
    assert_same_rows(targets, list(expected.items()))


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = make_sized_documents(
        spark, dict.fromkeys([None, "é", "b10", "b2", "Z", ""], [1, 1])
    )
    expected = [
        ("", 1.0),
        ("Z", 2.0),
        ("b10", 3.0),
        ("b2", 1.0),
        ("é", 2.0),
        (None, 3.0),
    ]
    assert_same_rows(assign_round_robin_weights(docs, (1, 2, 3)), expected)


def test_deep_reduction_tree_meets_targets_without_size_bias(spark):
    rng = Random(1)
    docs = make_sized_documents(
        spark, {"hot": rng.choices([1, 40], k=6000), "small": [20] * 1200}
    )
    weights = make_df(spark, WEIGHTS_SCHEMA, [("hot", 1), ("small", 0.7)])
    plan_df = plan_mix(docs, weights, fan_in=8)
    rows = collect_dicts(plan_mix(docs.repartition(7), weights, fan_in=8))
    assert_near_targets(rows)
    assert_same_rows(
        plan_df.select("doc_id", "copies"), [(r["doc_id"], r["copies"]) for r in rows]
    )
    hot_rows = group_by_source(rows)["hot"]
    for size in (1, 40):
        copies = [row["copies"] for row in hot_rows if row["size"] == size]
        expected_copies = hot_rows[0]["target"] / hot_rows[0]["source_size"]
        assert sum(copies) / len(copies) == pytest.approx(expected_copies, abs=0.03)


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "size", "copies", "pool", "copy"
    )
    plan_df = plan_mix(docs, assign_round_robin_weights(docs, (1, 2, 3)))
    rows = collect_and_check_passthrough(plan_df, len(make_edge_case_rows()))
    assert all(row["size"] == len(split_words(row["text"])) for row in rows)
    assert all(0 <= row["copies"] <= (3 if row["size"] else 0) for row in rows)
    assert [row["copies"] for row in rows if row["doc_id"] in (9, -10)] == [3] * 4
    assert_near_targets(rows)
    collect_and_check_passthrough(
        explode_copies(plan_df), sum(row["copies"] for row in rows)
    )
    empty_df = documents(spark, [])
    assert plan_mix(empty_df, assign_round_robin_weights(empty_df, (1, 2, 3))).isEmpty()


def test_job_allocates_full_word_budget_without_python_udfs(spark, sample, written):
    mix_df = queries.source_mix(spark, sample)
    rows = collect_dicts(mix_df)
    assert_near_targets(rows)
    targets = [
        source_rows[0]["target"] for source_rows in group_by_source(rows).values()
    ]
    assert sum(targets) == pytest.approx(sum(row["size"] for row in rows))
    assert all(
        row["taken"] == row["size"] * row["copies"] <= 3 * row["size"] for row in rows
    )
    assert_native(get_explain_output(mix_df), *written)
