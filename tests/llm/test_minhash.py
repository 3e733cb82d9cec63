from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from firmroll.llm import minhash, queries
from firmroll.llm.minhash import group_similar
from firmroll.llm.shingles import OnePermutation, ShingleSets
from firmroll.llm.words import Words
from firmroll.sources.scratch import materialize
from tests.llm.support import (
    documents,
    collect_and_check_passthrough,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, read_rows, get_sample_folder

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def group_brute_force(texts: dict[int, str | None], shingle_words: int) -> list[tuple]:
    def extract_shingles(text: str | None) -> set[tuple]:
        words = tuple(word.encode().lower() for word in split_words(text))
        return {
            words[i : i + shingle_words]
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }

    shingles, components = {
        doc_id: extract_shingles(text) for doc_id, text in texts.items()
    }, {k: {k} for k in texts}
    for a, b in combinations(texts, 2):
        sizes = sorted([len(shingles[a]), len(shingles[b])])
        if 0 < 4 * sizes[1] <= 5 * sizes[0] and 9 * len(
            shingles[a] & shingles[b]
        ) >= 4 * sum(sizes):
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in texts
    ]


def mutate_words(rng: Random, words: list[str], n_changes: int) -> list[str]:
    positions = set(rng.sample(range(len(words)), n_changes))
    return [
        f"{rng.getrandbits(40):x}" if i in positions else w for i, w in enumerate(words)
    ]


@pytest.fixture
def edge_counts(monkeypatch) -> list[int]:
    """Record how many candidate edges each step verifies against the full shingle sets."""
    counts = []
    original_confirmed = minhash._confirmed

    def confirmed_spy(*args):
        counts.append((edges := materialize(args[-1])).count())
        return original_confirmed(*args[:-1], edges)

    monkeypatch.setattr(minhash, "_confirmed", confirmed_spy)
    return counts


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_signatures_estimate_jaccard_similarity_even_with_empty_bins(size):
    spans = [range(size * 4 // 5), range(size // 5, size)]
    texts = [
        " ".join(f"{pair}-{n}" for n in span) for pair in range(60) for span in spans
    ]
    shingle_sets = ShingleSets.of(Words.of(pa.array(texts)), 1)
    hasher = OnePermutation.with_bins(128)
    signatures = hasher.signatures(shingle_sets)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.6, abs=0.03)
    first_doc_hashes = sorted(
        shingle_sets.hashes[: shingle_sets.sizes[0]].tolist(), reverse=True
    )
    bin_minima = {value * 128 >> 64: value for value in first_doc_hashes}
    densified = [
        next(bin_minima[n] for n in probe_order if n in bin_minima)
        for probe_order in hasher.probes.tolist()
    ]
    assert signatures[0].tolist() == densified


def test_finds_similar_pairs_missed_by_star_edges(spark, edge_counts):
    rng, texts = Random(1), []
    for _ in range(3):
        words = mutate_words(rng, [""] * 27, 27)
        for _ in range(25):
            texts.append(words := mutate_words(rng, words, rng.choice([1, 2, 3, 3, 4])))
    texts += [rng.sample("abcdefghijklmn", rng.randint(8, 10)) for _ in range(40)]
    texts_by_id = dict(enumerate(map(" ".join, rng.sample(texts, len(texts)))))
    grouped = group_similar(documents(spark, texts_by_id.items()), shingle_words=1)
    assert_same_rows(grouped.select(*RESULT_COLUMNS), group_brute_force(texts_by_id, 1))
    assert len(edge_counts) > 1


def test_comparisons_stay_bounded_for_many_near_duplicates_and_templated_texts(
    spark, edge_counts
):
    rng = Random(1)
    original, template = (mutate_words(rng, [""] * 100, 100) for _ in range(2))
    texts = [mutate_words(rng, original, rng.randint(4, 7)) for _ in range(400)] + [
        original
    ] * 50
    texts += [
        template + mutate_words(rng, [""] * n, n)
        for n in rng.choices(range(9, 40), k=400)
    ]
    texts_by_id = dict(enumerate(map(" ".join, texts)))
    grouped = group_similar(documents(spark, texts_by_id.items()), shingle_words=2)
    assert_same_rows(grouped.select(*RESULT_COLUMNS), group_brute_force(texts_by_id, 2))
    assert sum(edge_counts) < 3 * len(texts)


def test_handles_edge_case_rows(spark):
    boundary_rows = [
        (20, "a b c d e f g h i"),
        (21, "A B C D E F G H"),
        (22, "a b c d e f g"),
    ]
    rows = [
        *make_edge_case_rows(),
        *boundary_rows,
        (23, make_edge_case_rows()[5][1] + " more"),
        (24, "ONE"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "component_id", "kept", "sketch", "bucket"
    )
    result_rows = collect_and_check_passthrough(group_similar(docs), len(rows))
    duplicates = {
        (row["doc_id"], row["component_id"]) for row in result_rows if not row["kept"]
    }
    assert duplicates == {(9, 8), (None, 8), (9, -10), (21, 20), (23, 6), (24, 4)}
    shingle_counts = {row["doc_id"]: row["n_shingles"] for row in result_rows}
    assert [shingle_counts[doc_id] for doc_id in (1, 2, 3, 4, 7, 20)] == [
        0,
        0,
        0,
        1,
        1,
        5,
    ]
    assert group_similar(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark):
    folder = get_sample_folder("sf0.01")
    texts = {row["doc_id"]: row["text"] for row in read_rows(folder, "documents")}
    assert_same_rows(
        queries.similar_documents(spark, folder), group_brute_force(texts, 2)
    )
