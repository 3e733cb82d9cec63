from math import prod
from random import Random

import numpy as np
import pytest

from firmroll.llm import queries, queries_sql
from firmroll.llm.quality_rules import (
    BAD,
    GOOD,
    RULES,
    SIGNALS,
    LabelModel,
    Rule,
    add_quality_predictions,
    apply_rules,
    fit_label_model,
    evaluate_quality,
)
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
    assert_same_rows,
    collect_dicts,
    make_df,
    run_sql,
    write_tables,
)


def reference_counts(text: str) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [words[n : n + 8] for n in range(len(words) - 7)]
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for k in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_posteriors(vote_matrix: list[list[int]]) -> list[float]:
    """Compute each document's posterior P(GOOD) with non-vectorised expectation-maximisation."""

    def estimate_accuracy(rule_idx: int, label: int, weights: list[float]) -> float:
        weighted_votes = [
            (votes[rule_idx], weight)
            for votes, weight in zip(vote_matrix, weights)
            if votes[rule_idx]
        ]
        correct_weight = sum(weight for vote, weight in weighted_votes if vote == label)
        return (correct_weight + 2) / (
            sum(weight for _, weight in weighted_votes) + 2.5
        )

    p_good = [0.5 ** votes.count(BAD) for votes in vote_matrix]
    for _ in range(300):
        p_bad, likelihood_ratios = [1 - p for p in p_good], []
        for rule_idx in range(len(vote_matrix[0])):
            sensitivity = estimate_accuracy(rule_idx, GOOD, p_good)
            specificity = estimate_accuracy(rule_idx, BAD, p_bad)
            positive_ratio = sensitivity / (1 - specificity)
            negative_ratio = (1 - sensitivity) / specificity
            likelihood_ratios.append(
                {GOOD: max(positive_ratio, 1), BAD: min(negative_ratio, 1)}
            )
        prior_odds = (sum(p_good) + 1) / (sum(p_bad) + 1)
        posterior_odds = [
            prior_odds
            * prod(ratios.get(v, 1) for ratios, v in zip(likelihood_ratios, votes))
            for votes in vote_matrix
        ]
        p_good = [odds / (1 + odds) for odds in posterior_odds]
    return p_good


def test_counts_and_posteriors_match_reference_implementation(spark):
    rng = Random(3)
    texts = [
        make_prose(rng, 1 + n) if n % 4 else make_corrupted_prose(rng, n // 4, 1 + n)
        for n in range(100)
    ]
    texts += [f"{text}\n \n{text}" for text in texts[::10]]
    rows = collect_dicts(
        evaluate_quality(documents(spark, enumerate(texts))).orderBy("doc_id")
    )
    assert [tuple(row[name] for name in SIGNALS[:5]) for row in rows] == list(
        map(reference_counts, texts)
    )
    expected = reference_posteriors([row["votes"] for row in rows])
    assert [row["probability"] for row in rows] == pytest.approx(expected, abs=1e-6)


def test_rules_abstain_below_min_words_and_threshold_is_inclusive(spark):
    rules = [
        Rule("any", "n_symbols", 0, 0),
        Rule("long", "n_symbols", 0, 0, min_words=30),
    ]
    votes_df = apply_rules(
        documents(spark, enumerate(["$$$", "$ " * 30, "a b", ""])), rules
    )
    assert_same_rows(
        votes_df.select("votes"), [([-1, 0],), ([-1, -1],), ([1, 0],), ([0, 0],)]
    )
    constant_model = LabelModel(0.5, np.full(2, 0.5), np.full(2, 0.5))
    predictions_df = add_quality_predictions(
        votes_df.filter("doc_id = 2"), constant_model, min_words=1
    )
    assert_same_rows(predictions_df.select("probability", "kept"), [(0.5, True)])


def test_counts_match_reference_sql(spark, sample, tmp_path):
    rng = Random(1)
    alphabet = ["a ", "a ", "a ", "#é\t", "\n", " \r\n", "\xa0 "]
    texts = ["".join(rng.choices(alphabet, k=n)) for n in range(90)] + [None]
    for folder in (sample, write_tables(tmp_path, {"documents": enumerate(texts)})):
        predictions = queries.quality_predictions(spark, folder).toArrow()
        expected = run_sql(folder, queries_sql.QUALITY_COUNTS)
        assert_same_rows(predictions.select(expected.schema.names), expected)
        for row in collect_dicts(predictions):
            should_fail = (
                row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
            )
            assert row["base_failed"] == should_fail and not (
                should_fail and row["kept"]
            )


def test_label_model_recovers_true_accuracies_without_labels(spark):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    true_labels = np.where(rng.random((30_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((30_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.3] = 0
    model = fit_label_model(make_df(spark, "votes array<int>", zip(votes.tolist())), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.03)


@pytest.mark.parametrize("n_spoiled", [0, 60])
def test_noisy_rule_does_not_filter_out_clean_text(spark, n_spoiled):
    rng = Random(1)
    texts = [make_prose(rng, rng.randint(30, 200)) for _ in range(300)]
    texts += [
        make_corrupted_prose(rng, n, rng.randint(30, 200)) for n in range(n_spoiled)
    ]
    rules = [*RULES, Rule("whim", "n_words % 5", 3, 3)]
    rows = collect_dicts(evaluate_quality(documents(spark, enumerate(texts)), rules))
    assert {row["doc_id"] for row in rows if row["kept"]} == set(range(300))
    assert sum(BAD in row["votes"] for row in rows if row["kept"]) > 30


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "n_words", "votes", "kept"
    )
    rows = collect_and_check_passthrough(
        evaluate_quality(docs_df), len(make_edge_case_rows())
    )
    rows_by_id = {row["doc_id"]: row for row in rows}
    for blank_row in (rows_by_id[1], rows_by_id[2], rows_by_id[3]):
        assert not any(blank_row[name] for name in SIGNALS) and not any(
            blank_row["votes"]
        )
        assert blank_row["base_failed"] and not blank_row["kept"]
    assert rows_by_id[6]["n_words"] == 200_000 and rows_by_id[6]["kept"]
    assert [row["kept"] for row in rows if row["doc_id"] == 9] == [True] * 3
    assert evaluate_quality(documents(spark, [])).isEmpty()
