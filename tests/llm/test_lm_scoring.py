import os
import tracemalloc
from collections import Counter
from math import exp, log, log10, prod
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from firmroll.llm import queries
from firmroll.llm.lattice import Lattice, Vocabulary
from firmroll.llm.lm_scoring import score_documents, train_language_model
from tests.llm.support import (
    documents,
    collect_and_check_passthrough,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_dicts, read_rows

WEIGHTS = {
    b" a": 9,
    b"a": 5,
    b"b": 4,
    b"ab": 3,
    b"aba": 2,
    b" ": 2,
    "bé".encode(): 1,
    b"  ": 7,
}
PIECES = sorted({*WEIGHTS, *(bytes([byte]) for byte in range(256))} - {b"  "})
TINY_VOCABULARY = Vocabulary.of(WEIGHTS)
WORDS = ["a", "abab", "bé", "ababaab", "🐝x", "b"]


def enumerate_segmentations(data: bytes) -> list[list[int]]:
    if not data:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if data.startswith(piece)
    ]
    return [
        [piece_id, *tail]
        for piece_id, piece in prefixes
        for tail in enumerate_segmentations(data[len(piece) :])
    ]


def compute_marginal_probability(word: str, probabilities: np.ndarray) -> float:
    return sum(
        prod(probabilities[path])
        for path in enumerate_segmentations(f" {word}".encode())
    )


def tokenize(text: str | None) -> list[str | None]:
    return [*(word.encode().lower().decode() for word in split_words(text)), None]


def assert_baseline(
    scored: list[tuple[dict, str | None]], train_texts: list[str | None]
) -> None:
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    for row, text in scored:
        token_counts = [counts[token] for token in tokenize(text)]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row["base_score"] == pytest.approx(
            sum(log10((n + 1) / total) for n in token_counts)
        )


@pytest.mark.parametrize("chunk_bytes", [1, 2, 5, 8192])
def test_forward_backward_matches_sum_over_all_segmentations(monkeypatch, chunk_bytes):
    monkeypatch.setattr("firmroll.llm.lattice.CHUNK_BYTES", chunk_bytes)
    lattice = Lattice(
        pa.array([*WORDS, None]), TINY_VOCABULARY, np.log(TINY_VOCABULARY.probabilities)
    )
    expected = [
        log(compute_marginal_probability(word, TINY_VOCABULARY.probabilities))
        for word in WORDS
    ]
    assert lattice.log_likelihoods() == pytest.approx([*expected, 0])
    expected_counts = np.zeros(len(PIECES))
    for count, word in enumerate(WORDS, 1):
        for path in enumerate_segmentations(f" {word}".encode()):
            posterior = prod(
                TINY_VOCABULARY.probabilities[path]
            ) / compute_marginal_probability(word, TINY_VOCABULARY.probabilities)
            np.add.at(expected_counts, path, count * posterior)
    assert np.bincount(
        *lattice.expected_uses(np.arange(1, 8)), len(PIECES)
    ) == pytest.approx(expected_counts)


def test_scores_long_unsplittable_word_exactly_with_bounded_memory():
    vocabulary = Vocabulary.of({b"-": 3, b"--": 1})
    length = 200_000
    p_space, p_single, p_double = vocabulary.probabilities[
        [ord(" "), ord("-"), ord("-") + 1]
    ]
    # The sum over all segmentations follows a linear recurrence whose larger root soon dominates.
    smaller_root, larger_root = sorted(np.roots([1, -p_single, -p_double]))
    expected = (
        log(p_space) + (length + 1) * log(larger_root) - log(larger_root - smaller_root)
    )
    tracemalloc.start()
    lattice = Lattice(
        pa.array(["-" * length]), vocabulary, np.log(vocabulary.probabilities)
    )
    [score], (_, peak_bytes) = (
        lattice.log_likelihoods(),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert score == pytest.approx(expected, rel=1e-10)
    assert peak_bytes < 4 << 20


@pytest.mark.parametrize("n_common", [0, 2, 100])
def test_document_score_is_log_product_of_word_and_eos_probabilities(spark, n_common):
    model = train_language_model(
        documents(spark, enumerate(["a a ABAB b", "bé a"])), TINY_VOCABULARY
    )
    probabilities = np.exp(model.pieces.pieces)
    assert probabilities.sum() + exp(model.pieces.end) == pytest.approx(1)
    texts = [" ".join(WORDS), "A\n\nbÉ bÉ", ""]
    for row in collect_dicts(
        score_documents(documents(spark, enumerate(texts)), model, n_common)
    ):
        word_probs = [
            compute_marginal_probability(word, probabilities)
            for word in tokenize(row["text"])[:-1]
        ]
        assert row["score"] == pytest.approx(
            log10(prod(word_probs) * exp(model.pieces.end))
        )


def test_training_improves_held_out_score_and_ranks_text_above_noise(spark):
    rng = Random(1)
    vocabulary = Vocabulary.read(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    train_df = documents(spark, [(n, make_prose(rng, 200)) for n in range(30)])
    held_out_text = make_prose(rng, 200)
    eval_df = documents(spark, enumerate([held_out_text, held_out_text[::-1]]))
    scores = []
    for steps in (0, 2):
        scored_df = score_documents(
            eval_df, train_language_model(train_df, vocabulary, steps)
        )
        scores.append(
            [row["score"] for row in collect_dicts(scored_df.orderBy("doc_id"))]
        )
    (text_before, _), (text_after, noise_after) = scores
    assert text_after > text_before and text_after > noise_after


@pytest.mark.parametrize(
    "training", [make_edge_case_rows(), []], ids=["trained", "untrained"]
)
def test_handles_edge_case_rows(spark, training):
    model = train_language_model(
        with_conflicting_columns(documents(spark, training)), TINY_VOCABULARY, steps=1
    )
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "score", "n_tokens", "rare"
    )
    rows = collect_and_check_passthrough(
        score_documents(docs, model, n_common=50), len(make_edge_case_rows())
    )
    assert_baseline(
        [(row, row["text"]) for row in rows], [text for _, text, *_ in training]
    )
    assert all(-np.inf < row["score"] < 0 for row in rows)
    assert len({row["score"] for row in rows if row["n_tokens"] == 1}) == 1
    assert score_documents(documents(spark, []), model).isEmpty()


def test_job_excludes_held_out_fold_from_training(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if crc32(str(doc_id).encode()) % 7 != 2
    }
    rows = collect_dicts(queries.likelihood_scores(spark, sample))
    assert {
        row["doc_id"] for row in rows if row["held_out"]
    } == texts.keys() - train_texts.keys()
    assert rows[0]["train_tokens"] == sum(
        len(tokenize(text)) for text in train_texts.values()
    )
    assert_baseline(
        [(row, texts[row["doc_id"]]) for row in rows], list(train_texts.values())
    )
