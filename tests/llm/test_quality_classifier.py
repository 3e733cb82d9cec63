from collections import defaultdict
from itertools import pairwise
from math import exp
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firmroll.llm import queries, random_indexing
from firmroll.llm.batches import BATCH_BYTES
from firmroll.llm.network import Network, fit_temperature
from firmroll.llm.quality_classifier import classify_quality, train_quality_model
from firmroll.llm.random_indexing import WordVectors, get_index_positions
from firmroll.llm.vector_sums import packed, unpack_vectors
from tests.llm.support import (
    documents,
    collect_and_check_passthrough,
    make_edge_case_rows,
    make_prose,
    make_corrupted_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    collect_dicts,
    get_explain_output,
    make_df,
    read_rows,
    get_sample_folder,
)

LABELS_SCHEMA = "doc_id long, quality int"


def tokenize(text: str) -> list[str]:
    return [word.lower().rstrip(".,;:!?") for word in split_words(text)]


def build_context_vectors(texts: list[str]) -> dict[str, np.ndarray]:
    sums = defaultdict(lambda: np.zeros(32))
    for left, right in (pair for text in texts for pair in pairwise(tokenize(text))):
        right_positions, left_positions = get_index_positions(
            pa.array([right, left]), 32
        ).T
        for word, (pos_idx, neg_idx) in (left, right_positions[:2]), (
            right,
            left_positions[2:],
        ):
            sums[word][pos_idx] += 1
            sums[word][neg_idx] -= 1
    return {
        word: np.rint(127 * vec / max(np.linalg.norm(vec), 1))
        for word, vec in sums.items()
    }


def collect_pooled_features(vectors: WordVectors, docs_df) -> np.ndarray:
    return np.array(
        [row["features"] for row in collect_dicts(vectors.pool(docs_df).orderBy("key"))]
    )


def test_vector_packing_round_trips_for_all_integer_widths():
    vectors = np.array(
        [[0, 0], [-(2**40), 1], [127, -127], [128, 5], [1, -(2**15)], [3, 2**31]]
    )
    assert [len(row) for row in packed(vectors).to_pylist()] == [2, 16, 2, 4, 8, 16]
    assert np.array_equal(unpack_vectors(packed(vectors)[1:], 2), vectors[1:])


def test_words_with_same_neighbours_get_same_context_vector(spark):
    docs_df = documents(
        spark, enumerate(["the cat sleeps", "the dog sleeps", "buy pills now", None])
    )
    vectors = WordVectors.learn(docs_df)
    cat, dog, pills = collect_pooled_features(
        vectors, documents(spark, enumerate(["cat", "dog", "pills"]))
    )[:, :32]
    assert cat.any() and np.array_equal(cat, dog) and not np.array_equal(cat, pills)
    assert vectors.table.exceptAll(
        WordVectors.learn(docs_df.repartition(3)).table
    ).isEmpty()


def test_vectors_and_scores_match_reference_implementation(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = Random(1)
    texts = [
        make_prose(rng, 2 + n) if n % 3 else make_corrupted_prose(rng, n, 20)
        for n in range(30)
    ]
    docs_df = documents(spark, enumerate([*texts, "unheard of"]))
    contexts = build_context_vectors(texts)
    vectors = WordVectors.learn(docs_df.filter("doc_id < 30"), n_common=20)
    table = vectors.table.toArrow()
    actual = zip(
        table["word"].to_pylist(),
        unpack_vectors(table["context"].combine_chunks(), 32).tolist(),
    )
    assert sorted(actual) == sorted(
        (word, vec.tolist()) for word, vec in contexts.items()
    )
    assert 0 < len(vectors.common.words) <= 20

    means = [
        sum(map(contexts.get, tokens)) / 127 / (len(tokens) + 4)
        for tokens in map(tokenize, texts)
    ]
    for n_common in (0, 20, 10**6):
        features = collect_pooled_features(
            WordVectors.of(vectors.table, 32, n_common), docs_df
        )
        assert features[:, :32] == pytest.approx(
            np.array([*means, np.zeros(32)]), abs=1e-6
        )

    labels_df = make_df(spark, LABELS_SCHEMA, [(n, int(n % 3 > 0)) for n in range(30)])
    model = train_quality_model(docs_df, labels_df, vectors, steps=100)
    network = model.network
    for row, doc_features in zip(
        collect_dicts(classify_quality(docs_df, model).orderBy("doc_id")), features
    ):
        units = zip(network.hidden.T, network.hidden_bias, network.output)
        inputs = (doc_features - model.centre) / model.scale
        logit = sum(
            max(sum(inputs * weights) + bias, 0) * out_weight
            for weights, bias, out_weight in units
        )
        odds = exp((logit + network.output_bias[0]) / network.temperature)
        assert row["score"] == pytest.approx(odds / (1 + odds))


def test_classes_differing_only_in_vocabulary_require_context_vectors(spark):
    rng = Random(1)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(600)]
    texts = [" ".join(rng.sample(words[n % 2 :: 2], 60)) for n in range(600)]
    docs_df = documents(spark, enumerate(texts))
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(300)])

    def compute_held_out_accuracy(vectors: WordVectors) -> float:
        scored_df = classify_quality(
            docs_df, train_quality_model(docs_df, labels_df, vectors), threshold=0.5
        )
        return (
            scored_df.filter("doc_id >= 300 AND predicted = doc_id % 2").count() / 300
        )

    learned_vectors = WordVectors.learn(docs_df)
    zero_vectors = WordVectors.of(
        learned_vectors.table.withColumn("context", F.lit(bytes(32))), 32, 100
    )
    assert (
        compute_held_out_accuracy(learned_vectors) > 0.97
        and compute_held_out_accuracy(zero_vectors) < 0.65
    )


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(1).normal(size=(1200, 2))
    labels = (inputs[:, 0] * inputs[:, 1] > 0).astype(float)
    network = Network.fit(inputs[:900], labels[:900], units=16, steps=400, seed=0)
    assert np.mean((network.probabilities(inputs[900:]) > 0.5) == labels[900:]) > 0.95


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_model_trained_on_capped_sample_generalises_to_unseen_documents(spark):
    rng = Random(1)
    texts = [
        make_prose(rng, 20 + n) if n % 3 else make_corrupted_prose(rng, n, 20 + n)
        for n in range(400)
    ]
    docs_df = documents(spark, enumerate(texts))
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 3 > 0)) for n in range(0, 400, 5)]
    )
    labels_df = labels_df.union(
        make_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(1000, 2000)])
    )
    rows = collect_dicts(
        classify_quality(
            docs_df, train_quality_model(docs_df, labels_df, max_examples=70)
        )
    )
    assert np.mean([row["predicted"] == (row["doc_id"] % 3 > 0) for row in rows]) > 0.98


@pytest.mark.parametrize(
    ("labels", "constant"),
    [
        ([(1, 0), (2, 0), (7, 0), (6, 1), (8, 1), (9, 1), (9, 1)], None),
        (
            [(8, 1), (8, 1), (4, 0), (4, 1), (5, None), (6, 7), (None, 0), (99, 0)],
            2 / 3,
        ),
        ([], 1 / 2),
    ],
    ids=["usable", "one usable", "none"],
)
def test_handles_edge_case_rows(spark, labels, constant):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "score", "label", "quality", "features"
    )
    model = train_quality_model(
        docs_df,
        with_conflicting_columns(make_df(spark, LABELS_SCHEMA, labels), "text"),
        steps=100,
    )
    rows = collect_and_check_passthrough(
        classify_quality(docs_df, model), len(make_edge_case_rows())
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    blank_scores = [row["score"] for row in rows if row["doc_id"] in (1, 2, 3)]
    assert blank_scores == pytest.approx(blank_scores[:1] * 3)
    assert constant is None or all(
        row["score"] == pytest.approx(constant) for row in rows
    )


def test_score_threshold_is_inclusive(spark):
    docs_df = documents(spark, [(1, "any text")])
    constant_model = train_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, []))
    assert classify_quality(docs_df, constant_model, 0.5).select(
        "score", "predicted"
    ).first() == (0.5, 1)


def test_empty_input_returns_no_scores(spark):
    docs_df = documents(spark, [])
    model = train_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, [(1, 1)]))
    assert classify_quality(docs_df, model).isEmpty()


def test_quality_scores_query_is_accurate_on_held_out_fold(spark):
    folder = get_sample_folder("sf0.01")
    labels = {row["doc_id"]: row["quality"] for row in read_rows(folder, "labels")}
    rows = collect_dicts(queries.quality_scores(spark, folder).filter("held_out"))
    train_ids = {
        row["doc_id"] for row in collect_dicts(queries.training_labels(spark, folder))
    }
    assert train_ids == labels.keys() - {row["doc_id"] for row in rows}
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label
            for row in rows
            if labels.get(row["doc_id"]) == label
        ]
        assert np.mean(is_correct) > 0.9


def test_shuffle_separates_pooling_from_next_python_stage(spark):
    docs_df = documents(spark, enumerate(["the cat sleeps", "the dog sleeps"]))
    features_df = WordVectors.learn(docs_df).pool(docs_df)
    features_df.collect()
    downstream_plan = get_explain_output(features_df).partition("MapInArrow")[0]
    assert (
        "SortMergeJoin" in downstream_plan
        and "BroadcastHashJoin" not in downstream_plan
    )


def test_arrow_batch_size_is_bounded_for_long_texts(spark, monkeypatch):
    original_slices = random_indexing.slices

    def slice_with_size_check(texts: pa.Array) -> list[slice]:
        if texts.nbytes > 2 * BATCH_BYTES:
            raise MemoryError(texts.nbytes)
        return original_slices(texts)

    monkeypatch.setattr(random_indexing, "slices", slice_with_size_check)
    monkeypatch.setattr(random_indexing, "BYTES_PER_SUM", 4 << 20)
    text = F.repeat(F.lit("w" * 99 + " "), 1000).alias("text")
    vectors = WordVectors.learn(spark.range(0, 100, 1, 1).select(text))
    assert collect_dicts(vectors.table.select("count")) == [{"count": 100_000}]
