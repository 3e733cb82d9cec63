from collections import Counter
from itertools import permutations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from firmroll.llm import gram_lists, variable_grams
from firmroll.llm.flanks import flank_hashes
from firmroll.llm.gram_lists import UNSETTLED, Entries, generate_candidate_pairs
from firmroll.llm.spelling_variants import group_variants, extract_letter_runs
from firmroll.llm.variable_grams import GramDictionary, Letters
from tests.llm.support import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted_tuples


def generate_edits(word: str, alphabet: set[str] | str) -> set[str]:
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {
        a + char + b[skip:]
        for a, b in splits
        for char in ["", *alphabet]
        for skip in (0, 1)
    }
    return edits - {word}


def group_brute_force(counts: Counter, min_length: int = 7) -> list[tuple]:
    counts = {
        word: n for word, n in counts.items() if len(word) >= min_length and n >= 2
    }
    alphabet = set("".join(counts))
    parents = {}
    neighbour_counts = {}
    for word, n in counts.items():
        neighbours = generate_edits(word, alphabet) & counts.keys()
        most_frequent = min(
            neighbours, key=lambda other: (-counts[other], other), default=None
        )
        parents[word], neighbour_counts[word] = (
            most_frequent if neighbours and counts[most_frequent] >= 10 * n else None
        ), len(neighbours)

    def find_root(word: str) -> str:
        return find_root(parents[word]) if parents[word] else word

    return [
        (w, parents[w], find_root(w), n, neighbour_counts[w], counts.get(parents[w]))
        for w, n in counts.items()
    ]


def make_words_df(spark, words):
    return spark.createDataFrame(pa.table({"word": pa.array(list(words), pa.string())}))


def make_synthetic_words(n_words: int, prefix: str = "") -> list[str]:
    rng = Random(n_words)
    return sorted(
        {prefix + "".join(rng.choices(SYLLABLES, k=6)) for _ in range(n_words)}
    )


def test_frequent_grams_are_longer_and_single_edit_bound_is_tight(spark):
    dictionary = GramDictionary.build(
        make_words_df(spark, make_synthetic_words(500)), range(2, 6), 0.003
    )
    assert 0 < len(dictionary.frequent) < 4 / 0.003
    words = ["theringbade", "qxzjqxw", "a", "badeqxkilo"]
    grams = dictionary.decompose(pa.array(words))
    lengths = np.split((grams.last - grams.first) // 2 + 1, grams.offsets[1:-1])
    assert (max(lengths[0]), max(lengths[1])) == (5, 2) and grams.bounds[
        0
    ] > grams.bounds[1]
    for word, bound in zip(words, grams.bounds):
        variants = dictionary.decompose(
            pa.array([word, *generate_edits(word, "abdeiqr")])
        )
        original_grams, *edited_grams = map(
            Counter, np.split(variants.hashes, variants.offsets[1:-1])
        )
        assert (
            max((original_grams - edited).total() for edited in edited_grams) == bound
        )


def test_shared_prefix_does_not_cause_all_pairs_comparison(spark):
    def count_candidate_pairs(words: list[str]) -> int:
        dictionary = GramDictionary.build(
            make_words_df(spark, words), range(2, 6), 1e-4
        )
        grams = dictionary.decompose(pa.array(words))
        return sum(
            len(a) for a, _ in generate_candidate_pairs(Entries.unmerged(grams), grams)
        )

    n_pairs_small, n_pairs_large = (
        count_candidate_pairs(make_synthetic_words(n, "commonstem"))
        for n in (5000, 20_000)
    )
    assert n_pairs_large < 6 * n_pairs_small and n_pairs_large < 100 * 20_000


@pytest.mark.parametrize(
    "settings",
    [{"frequent_share": 0.004}, {"gram_lengths": range(1, 4), "max_list_size": 150}],
)
def test_grouping_matches_brute_force_for_dense_vocabulary(spark, settings):
    rng = Random(1)
    words = [
        "".join(letters) for n in range(1, 8) for letters in product("aé", repeat=n)
    ]
    words += ["".join(rng.choices("aabé🐝", k=rng.randint(1, 9))) for _ in range(1500)]
    counts = Counter({word: rng.choice([1, 2, 2, 3, 20, 20, 200]) for word in words})
    grouped_df = group_variants(
        make_words_df(spark, counts.elements()), min_length=1, **settings
    )
    expected = group_brute_force(counts, min_length=1)
    assert any(parent not in (None, root) for _, parent, root, *_ in expected)
    assert_same_rows(grouped_df, expected)


def make_confusable_words() -> list[str]:
    """Generate words with repeated letters or syllables, and words with the same grams permuted."""
    repeated_letters = ["n" * a + "o" * b for a in range(12) for b in range(7, 40)]
    repeated_syllables = [
        "ha" * n + suffix for n in range(4, 60) for suffix in ("", "h")
    ]
    permuted = [
        "oooo".join(["", *letters, ""]) for letters in permutations("hahnbé", 5)
    ]
    return sorted({*repeated_letters, *repeated_syllables, *permuted})


def test_words_share_a_flank_hash_iff_one_edit_apart(monkeypatch):
    monkeypatch.setattr(variable_grams, "COMPARED_LETTERS", 1000)
    words = [
        "".join(letters) for n in range(5) for letters in product("aé🐝", repeat=n)
    ]
    letters = Letters.of(pa.array(words), 1)
    hash_sets = [
        set(hashes.ravel())
        for hashes in np.split(flank_hashes(letters), letters.offsets[1:-1])
    ]
    pairs = list(permutations(range(len(words)), 2))
    expected = [words[b] in generate_edits(words[a], "aé🐝") for a, b in pairs]
    assert [bool(hash_sets[a] & hash_sets[b]) for a, b in pairs] == expected
    assert letters.one_edit_apart(*np.array(pairs).T).tolist() == expected


def test_gram_filter_leaves_only_confusable_words_unresolved(spark):
    regular_words = make_synthetic_words(5000)
    words = [*regular_words, *make_confusable_words()]
    dictionary = GramDictionary.build(make_words_df(spark, words), range(2, 6), 1e-4)
    grams = dictionary.decompose(pa.array(words))
    candidate_pairs = generate_candidate_pairs(Entries.unmerged(grams), grams)
    assert np.concatenate([a[b == UNSETTLED] for a, b in candidate_pairs]).min() >= len(
        regular_words
    )


@pytest.mark.parametrize(("max_steps", "max_list_size"), [(16, 20_000), (2, 100)])
def test_grouping_matches_brute_force_for_words_with_same_grams(
    spark, monkeypatch, max_steps, max_list_size
):
    monkeypatch.setattr(gram_lists, "MAX_STEPS", max_steps)
    rng = Random(1)
    words = [*make_synthetic_words(300), *make_confusable_words()]
    counts = Counter({word: rng.choice([1, 2, 2, 3, 20, 200]) for word in words})
    grouped_df = group_variants(
        make_words_df(spark, counts.elements()), max_list_size=max_list_size
    )
    assert_same_rows(grouped_df, group_brute_force(counts))


def test_handles_repeated_letter_words_and_variants_of_very_long_word(spark):
    long_word = "".join(Random(1).choices("acgt", k=100_000))
    variants = [f"{long_word[:i]}x{long_word[i:]}" for i in range(0, 100_000, 1400)]
    counts = Counter(dict.fromkeys([*variants, *("z" * n for n in range(7, 1000))], 2))
    grouped_df = group_variants(
        make_words_df(spark, [*counts.elements(), *[long_word] * 20])
    )
    actual_df = grouped_df.selectExpr("length(word)", "n_near", "length(root)")
    expected = [(n, 2 - (n in (7, 999)), n) for n in range(7, 1000)]
    expected += [
        (100_000, len(variants), 100_000),
        *[(100_001, 1, 100_000)] * len(variants),
    ]
    assert_same_rows(actual_df, expected)


def test_letter_runs_lowercase_only_ascii_and_split_on_unsupported_letters(spark):
    runs_df = extract_letter_runs(
        documents(spark, [(1, "ÉCOLE naïve×x, Žluť 3d"), (2, None), (None, "a A")])
    )
    expected = [
        (1, "École"),
        (1, "naïve×x"),
        (1, "lu"),
        (1, "d"),
        (None, "a"),
        (None, "a"),
    ]
    assert_same_rows(runs_df, expected)


def test_handles_edge_case_rows(spark):
    long_word = "ab" * 20_000
    rows = [
        *make_edge_case_rows()[:5],
        *[(7, long_word)] * 20,
        (None, f"{long_word[1:]} {long_word[1:]}"),
    ]
    rows += [(8, "Spelling spellins " * 20 + "spellinx spellinx lonelier lonelier")]
    runs_df = extract_letter_runs(
        with_conflicting_columns(documents(spark, rows), "n")
    ).select("word")
    grouped_df = group_variants(
        runs_df.union(make_words_df(spark, [None, None, "", ""]))
    )
    assert collect_sorted_tuples(grouped_df) == [
        (long_word, None, long_word, 20, 1, None),
        (long_word[1:], long_word, long_word, 2, 1, 20),
        ("lonelier", None, "lonelier", 2, 0, None),
        ("spelling", None, "spelling", 20, 2, None),
        ("spellins", None, "spellins", 20, 2, None),
        ("spellinx", "spelling", "spelling", 2, 2, 20),
    ]
    assert group_variants(
        make_df(spark, "word string, n string, form int", [])
    ).isEmpty()
