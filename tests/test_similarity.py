"""Tests for the similarity searches against brute-force, all-pairs baselines."""

import math
from itertools import combinations
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from firmroll.functions.text import trigrams
from firmroll.operators import set_similarity
from firmroll.operators.clients import find_top_prospects, generate_prospect_candidates
from firmroll.operators.edit_distance import find_candidate_pairs, find_fuzzy_matches
from firmroll.plans import linkage, linkage_sql
from firmroll.session import MAX_GROUP_ROWS
from tests.support import (
    assert_same_rows,
    make_df,
    run_sql,
    get_sample_folder,
    collect_sorted_tuples,
)

LEGAL_FORM = " spolocnost s rucenim obmedzenym"


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def find_similar_pairs_brute_force(sets: list[set], threshold: float) -> list[tuple]:
    pairs = combinations(enumerate(sets), 2)
    scored = (
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in pairs
        if a and b
    )
    return [pair for pair in scored if pair[3] >= threshold]


def assert_precision_and_recall(actual: list[tuple], expected: list[tuple]) -> None:
    assert expected and len(actual) == len(set(actual))
    assert set(actual) <= set(expected)
    missing = set(expected) - set(actual)
    assert all(pair[-1] < 1 for pair in missing)
    assert len(missing) <= math.ceil(0.02 * sum(pair[-1] < 1 for pair in expected))


@pytest.mark.parametrize("ending", ["", LEGAL_FORM])
def test_fuzzy_matching_finds_all_pairs_within_two_edits(spark, monkeypatch, ending):
    monkeypatch.setattr("firmroll.operators.edit_distance.MAX_TARGETS", 1)
    rng = Random(1)

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "🐝"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    lengths = [3, 4, 9] * 10 if ending else [*range(1, 30)] * 2
    targets = {"".join(rng.choices("abł🐝", k=length)) + ending for length in lengths}
    queries = {add_typos(target) for target in sorted(targets) for _ in range(15)}
    queries |= {
        add_typos(target.removesuffix(ending)) + ending
        for target in sorted(targets) * 3
    }
    expected = [
        (query, target, distance)
        for query in queries
        for target in targets
        if abs(len(query) - len(target)) <= 2
        and (distance := edit_distance(query, target)) <= 2
    ]
    inputs = make_df(spark, "query string", zip(queries)), make_df(
        spark, "target string", zip(targets)
    )
    assert_same_rows(find_fuzzy_matches(*inputs), expected)


def test_find_similar_sets_handles_oversized_buckets_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(set_similarity, "MAX_BUCKET_SETS", 3)
    monkeypatch.setattr(set_similarity, "TILE_SIZE", 7)
    rng = Random(1)
    common_tokens = {f"common {n}" for n in range(12)}
    stems = [rng.sample("abcdefghijkl", rng.randint(1, 5)) for _ in range(120)]
    sets = [common_tokens.union(stem) for stem in stems]
    sets += sets[:1] * 40 + sets[1:20] * 2 + [set(), set()]
    sets_df = make_df(spark, "id int, tokens array<string>", enumerate(map(list, sets)))
    result = set_similarity.find_similar_sets(sets_df, 0.8)
    assert_precision_and_recall(
        collect_sorted_tuples(result), find_similar_pairs_brute_force(sets, 0.8)
    )


def test_find_similar_groups_handles_oversized_groups(spark, configure):
    configure(MAX_GROUP_ROWS, 8)
    rng = Random(1)
    sets = [set(rng.sample("abcdefghijkl", rng.randint(1, 11))) for _ in range(70)]
    tokens_df = make_df(
        spark, "id int, token string", [(n, t) for n, s in enumerate(sets) for t in s]
    )
    result = set_similarity.find_similar_groups(tokens_df, 0.75, min_tokens=4)
    expected = find_similar_pairs_brute_force(
        [tokens if len(tokens) >= 4 else set() for tokens in sets], 0.75
    )
    assert_precision_and_recall(collect_sorted_tuples(result), expected)


@pytest.mark.parametrize(
    ("search", "all_pairs"),
    [
        (linkage.lookalike_names, linkage_sql.ALL_LOOKALIKE_NAMES),
        (linkage.similar_organizations, linkage_sql.ALL_SIMILAR_ORGANIZATIONS),
    ],
    ids=["names", "organizations"],
)
def test_search_has_no_false_positives_and_high_recall(spark, search, all_pairs):
    folder = get_sample_folder("sf0.01")
    expected = collect_sorted_tuples(run_sql(folder, all_pairs))
    assert_precision_and_recall(collect_sorted_tuples(search(spark, folder)), expected)


@pytest.mark.parametrize("common", [0, 20])
def test_top_prospects_in_large_town_match_brute_force_ranking(
    spark, monkeypatch, common
):
    def sample_labels(pool: str, count: int) -> list[str]:
        chosen = [*rng.sample(pool, count), *(f"common{n}" for n in range(common))]
        return rng.sample(chosen, len(chosen))

    monkeypatch.setattr("firmroll.operators.clients.BLOCK_COMPANIES", 50)
    rng = Random(1)
    companies = [
        (f"{n:04}", "Nitra", sample_labels("abcdefg", n % 6)) for n in range(600)
    ]
    clients = [(n, "NITRA", sample_labels("abcdefgh", n % 8)) for n in range(80)]
    expected = []
    for client_id, _, client_labels in clients:
        matches = sorted(
            (-len(positions), positions[0], ico)
            for ico, _, labels in companies
            if (
                positions := [
                    pos for pos, label in enumerate(labels, 1) if label in client_labels
                ]
            )
        )
        expected += [
            (client_id, ico, rank, -n, pos)
            for rank, (n, pos, ico) in enumerate(matches[:4], 1)
        ]
    result = find_top_prospects(
        make_df(spark, "profile_id int, city string, keywords array<string>", clients),
        make_df(
            spark, "ico string, municipality string, keywords array<string>", companies
        ),
        count=4,
    )
    assert_same_rows(result, expected)


def make_random_names(rng: Random, count: int, length: int, suffix: str) -> list[tuple]:
    return [
        ("".join(rng.choices(ascii_lowercase, k=length)) + suffix,)
        for _ in range(count)
    ]


def test_name_candidates_scale_linearly_with_long_legal_form_suffix(spark):
    def count_candidates(count: int) -> int:
        names = make_random_names(Random(count), 2 * count, 8, LEGAL_FORM)
        # Half of the queries also appear in the targets.
        queries = names[:count]
        targets = names[count // 2 : count // 2 + count]
        inputs = make_df(spark, "query string", queries), make_df(
            spark, "target string", targets
        )
        return find_candidate_pairs(*inputs).distinct().count()

    small_count = count_candidates(250)
    large_count = count_candidates(1000)
    assert large_count <= 5 * small_count and large_count < 1000


def test_prospect_candidates_scale_linearly_with_town_size(spark):
    def count_candidates(count: int) -> int:
        rng = Random(count)
        label_lists = [rng.sample(ascii_lowercase[:14], 6) for _ in range(2 * count)]
        requests = [("nitra", sorted(labels)) for labels in label_lists[:count]]
        companies = [
            (str(n), labels, "nitra") for n, labels in enumerate(label_lists[count:])
        ]
        return generate_prospect_candidates(
            make_df(spark, "town string, sought array<string>", requests),
            make_df(
                spark, "ico string, keywords array<string>, town string", companies
            ),
            count=10,
        ).count()

    assert count_candidates(4000) <= 5 * count_candidates(1000)


@pytest.mark.parametrize(("n_requests", "n_companies"), [(3, 12), (100, 400)])
def test_prospect_candidates_stay_bounded_with_many_shared_labels(
    spark, n_requests, n_companies
):
    shared_labels = list(ascii_lowercase[:20])
    requests = [("nitra", [*shared_labels, f"z{n}"]) for n in range(n_requests)]
    companies = [(str(n), shared_labels, "nitra") for n in range(n_companies)]
    candidates = generate_prospect_candidates(
        make_df(spark, "town string, sought array<string>", requests),
        make_df(spark, "ico string, keywords array<string>, town string", companies),
        count=10,
    )
    assert candidates.count() <= 2 * n_requests * n_companies


def test_lookalike_candidates_scale_linearly_with_legal_form_suffix(spark):
    def count_candidates(count: int) -> int:
        names = make_random_names(Random(count), count, 14, " s r o")
        names += [(f"x{name}",) for (name,) in names[: count // 10]]
        sets_df = make_df(spark, "set_id string", names).withColumn(
            "tokens", trigrams(F.col("set_id"))
        )
        return set_similarity.generate_candidate_pairs(sets_df, 0.8).count()

    assert count_candidates(4000) <= 5 * count_candidates(1000)
