"""Evaluate the ML jobs on held-out rows and on synthetic data with known structure."""

import re
from collections import Counter
from math import ceil
from random import Random

import pytest

from firmroll.operators import classifier
from firmroll.operators.classifier import TokenClassifier, build_vocabularies
from firmroll.operators.clustering import cluster_by_words, word_features
from firmroll.operators.dictionary import Dictionary
from firmroll.operators.synonyms import propose_synonyms
from firmroll.plans import common_sql, learning, stages_sql
from firmroll.session import MAX_GROUP_ROWS
from firmroll.sources.store import TableStore
from tests.awkward import make_edge_case_tables
from tests.support import (
    TERMS_SCHEMA,
    assert_same_rows,
    collect_dicts,
    get_explain_output,
    make_df,
    read_rows,
    run_sql,
    get_sample_folder,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def folder() -> str:
    return get_sample_folder("sf0.01")


def test_saved_model_predicts_and_falls_back_to_majority_label(spark, tmp_path):
    texts = ["bakery bread", "bread rolls", "bakery", "timber yard", "timber saws"]
    texts += ["bakeries", "saws unheard", "unheard", ""]
    vocabulary_df = build_vocabularies(
        make_df(spark, "key int, text string", enumerate(texts)), "key", "text"
    )
    train_df = make_df(
        spark, "id int, label string", enumerate(["food"] * 3 + ["wood"] * 2)
    )
    store = TableStore(spark, str(tmp_path))
    TokenClassifier.train(vocabulary_df, train_df).save(store, "model")
    test_df = make_df(spark, "id int", zip(range(5, 9)))
    assert_same_rows(
        TokenClassifier.load(store, "model").predict(vocabulary_df, test_df),
        [(5, "food", 1.0), (6, "wood", 1.0), (7, "food", 0.6), (8, "food", 0.6)],
    )


def test_token_has_weight_for_every_positively_associated_label(spark):
    texts_df = make_df(
        spark, "key int, text string", enumerate(["shared"] * 8 + ["other"] * 8)
    )
    train_df = make_df(spark, "id int, label int", enumerate(range(16)))
    weights_df = TokenClassifier.train(
        build_vocabularies(texts_df, "key", "text"), train_df
    ).weights
    assert weights_df.filter("token = 'shared'").count() == 8


def test_scores_are_summed_in_blocks_without_shuffling_by_id_and_label(
    spark, monkeypatch
):
    monkeypatch.setattr(classifier, "WORDS_PER_BLOCK", 100, raising=False)
    rng = Random(1)
    words = [f"word{stem}{suffix}" for stem in "abcdefgh" for suffix in "xyz"]
    texts = [" ".join(rng.choices(words, k=6)) for _ in range(120)]
    vocabulary_df = build_vocabularies(
        make_df(spark, "key int, text string", enumerate(texts)), "key", "text"
    )
    train_df = make_df(spark, "id int, label int", [(n, n % 9) for n in range(60)])
    weights = collect_sorted_tuples(
        TokenClassifier.train(vocabulary_df, train_df).weights
    )
    expected = []
    for key in range(60, 120):
        tokens = [
            token
            for word in set(texts[key].split())
            for token in (word, f"{word[:5]}-")
        ]
        scores = Counter()
        for token, label, weight in weights:
            scores[label] += tokens.count(token) * ceil(weight * 1e9)
        best_label = min(scores, key=lambda label: (-scores[label], label))
        expected.append((key, best_label, scores[best_label] / scores.total()))
    model = TokenClassifier(
        make_df(spark, "token string, label int, weight double", weights)
    )
    predictions_df = model.predict(
        vocabulary_df, make_df(spark, "id int", zip(range(60, 120)))
    )
    assert_same_rows(predictions_df, expected)
    assert not re.search(
        r"hashpartitioning\(id#\d+, label#", get_explain_output(predictions_df)
    )


def test_predict_breaks_ties_by_lowest_label_and_handles_out_of_vocabulary_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(classifier, "WORDS_PER_BLOCK", 1)
    weights = [("a", "ž", 0.5), ("a", "z", 0.5), (None, "usual", 0.25)]
    model = TokenClassifier(
        make_df(spark, "token string, label string, weight double", weights)
    )
    texts_df = make_df(spark, "id int, text string", enumerate("abcd"))
    predictions_df = model.predict(
        build_vocabularies(texts_df, "id", "text"), texts_df.select("id")
    )
    assert_same_rows(
        predictions_df, [(0, "z", 0.5), *((key, "usual", 0.25) for key in (1, 2, 3))]
    )


def test_build_vocabularies_scales_partitions_and_splits_skewed_keys(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(classifier, "TEXTS_PER_TASK", 2, raising=False)
    rows = [(max(key, 39), f"all own{key}") for key in range(80)]
    texts_df = make_df(spark, "key int, text string", rows)
    assert build_vocabularies(texts_df, "key", "text").rdd.getNumPartitions() >= 40
    configure(MAX_GROUP_ROWS, 10)
    vocabularies = collect_sorted_tuples(build_vocabularies(texts_df, "key", "text"))
    pairs = {(key, word) for key, text in rows for word in text.split()}
    assert sorted(
        (key, word) for key, words in vocabularies for word in words
    ) == sorted(pairs)
    assert max(len(words) for _, words in vocabularies) < 10


def test_sector_prediction_accuracy_on_held_out_organizations(spark, folder):
    valid_codes = {row["id"] for row in read_rows(folder, "activity_codes")}
    codes = {
        row["id"]: row["main_activity_code_id"]
        for row in read_rows(folder, "organizations")
    }
    train_ids = {key for key, code in codes.items() if code in valid_codes and key % 5}
    predictions = collect_sorted_tuples(learning.sector_prediction(spark, folder))
    assert sorted(row[0] for row in predictions) == sorted(codes.keys() - train_ids)
    train_codes = {codes[key] for key in train_ids}
    for key, held_out, code, confidence in predictions:
        assert (
            held_out == (codes[key] in valid_codes)
            and code in train_codes
            and 0 <= confidence <= 1
        )
    is_correct = [
        code == codes[key] for key, held_out, code, _ in predictions if held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.5


def test_held_out_codes_do_not_leak_into_training(spark, awkward, tmp_path):
    tables = make_edge_case_tables()
    for row in tables["organizations"]:
        if row["id"] % 5 == 0 and row["main_activity_code_id"] in range(1, 7):
            row["main_activity_code_id"] = 6
    predictions_df = learning.sector_prediction(spark, write_tables(tmp_path, tables))
    assert_same_rows(predictions_df, learning.sector_prediction(spark, awkward))


def test_segment_prediction_accuracy_on_held_out_companies(spark, folder):
    labels = dict(
        collect_sorted_tuples(run_sql(folder, stages_sql.STORED_COMPANY_KEYWORDS))
    )
    train_labels = {
        ico: keywords[0]
        for ico, keywords in labels.items()
        if keywords and ico[-1] not in "05"
    }
    predictions = collect_sorted_tuples(learning.segment_prediction(spark, folder))
    for ico, label, predicted, confidence in predictions:
        assert ico not in train_labels and label == next(iter(labels[ico]), None)
        assert predicted in train_labels.values() and 0 <= confidence <= 1
    is_correct = [label == predicted for _, label, predicted, _ in predictions if label]
    assert len(is_correct) == sum(map(bool, labels.values())) - len(train_labels)
    assert sum(is_correct) / len(is_correct) > 0.5


def test_clusters_are_balanced_and_align_with_activity_codes(spark, folder):
    rows = collect_sorted_tuples(learning.activity_clusters(spark, folder))
    sizes = Counter(cluster for _, _, cluster in rows)
    assert (
        set(sizes) <= set(range(50))
        and len(sizes) >= 25
        and max(sizes.values()) < len(rows) / 2
    )

    def count_pairs_by(key_func) -> int:
        group_sizes = Counter(
            key_func(code, cluster) for _, code, cluster in rows if code is not None
        )
        return sum(n * (n - 1) for n in group_sizes.values())

    pairwise_precision = count_pairs_by(lambda *keys: keys) / count_pairs_by(
        lambda _, cluster: cluster
    )
    baseline = count_pairs_by(lambda code, _: code) / count_pairs_by(lambda *_: None)
    assert pairwise_precision > 2 * baseline


def test_identical_vocabularies_share_cluster_on_small_input(spark):
    texts = [(1, "all bread"), (2, "bread"), (2, "all"), (3, "all timber"), (4, "all")]
    df = make_df(spark, "key int, text string", texts)
    clusters = dict(collect_sorted_tuples(cluster_by_words(df, "key", "text", 50)))
    assert clusters[1] == clusters[2] != clusters[3] and len(clusters) == 4


def test_words_with_same_prefix_have_distinct_features(spark):
    df = make_df(spark, "key int, text string", [(1, "transport"), (2, "translation")])
    features = word_features(df, "key", "text", 999).collect()
    first, second = (set(row.present.indices) for row in features)
    assert len(first - second) == len(second - first) == len(first & second) == 1


def test_similarity_uses_all_context_words(spark):
    # Each word has 45 strongly associated context words; they share only 5 weaker ones.
    pairs = [(word, f"{word}{n}") for word in ("mill", "quern") for n in range(45)] * 9
    pairs += [(word, f"both{n}") for word in ("mill", "quern") for n in range(5)] * 8
    texts = [
        f"{word} {context} " + f"x{n} " * 9 for n, (word, context) in enumerate(pairs)
    ]
    dictionary = Dictionary.of(
        make_df(spark, TERMS_SCHEMA, [(0, "milling", 1, "mill")])
    )
    proposals_df = propose_synonyms(
        make_df(spark, "text string", zip(texts)), "text", dictionary, 999
    )
    assert proposals_df.filter("candidate = 'quern' AND similarity > 0").count() == 1


def test_proposed_synonyms_match_source_term_rule_above_chance(spark, folder):
    # The rules are not used to train the vectors, so their term groupings act as held-out labels.
    terms = collect_dicts(run_sql(folder, f"SELECT * FROM {common_sql.SLOVAK_TERMS}"))
    proposals = collect_dicts(
        learning.term_synonyms(spark, folder).filter("relation = 'synonym'")
    )
    keywords_by_candidate = {
        word: {row["keyword"] for row in terms if row["term"] in word}
        for word in {proposal["candidate"] for proposal in proposals}
    }
    labels = [proposal["keyword"] for proposal in proposals]

    def count_matches(labels: list[str]) -> int:
        return sum(
            label in keywords_by_candidate[p["candidate"]]
            for label, p in zip(labels, proposals)
        )

    assert count_matches(labels) > 2 * count_matches(
        Random(1).sample(labels, len(labels))
    )


def test_words_with_similar_contexts_are_proposed_as_synonyms(spark):
    rng = Random(1)
    topics = {
        "bakery": (
            ["bakery", "bakeries", "patisserie"],
            "bread rolls cakes flour ovens dough",
        ),
        "sawmill": (["sawmills", "lumberyard"], "planks beams logs bark pine oak"),
        "garage": (["garage", "workshop"], "tyres brakes engines oil clutch gears"),
    }
    texts = [
        " ".join([rng.choice(names), *rng.sample(context.split(), 2), "and", f"no{n}"])
        for n in range(100)
        for names, context in topics.values()
    ]
    terms = [(n, f"label {n}", 1, term) for n, term in enumerate([*topics, "unheard"])]
    dictionary = Dictionary.of(make_df(spark, TERMS_SCHEMA, terms))
    df = make_df(spark, "text string", zip(texts))
    proposals = collect_dicts(propose_synonyms(df, "text", dictionary, 1))
    actual = {
        (p["term"], p["relation"]): (p["candidate"], p["is_matched"]) for p in proposals
    }
    assert actual == {
        ("bakery", "inflection"): ("bakeries", False),
        ("bakery", "synonym"): ("patisserie", False),
        ("sawmill", "inflection"): ("sawmills", True),
        ("sawmill", "synonym"): ("lumberyard", False),
        ("garage", "synonym"): ("workshop", False),
    }
