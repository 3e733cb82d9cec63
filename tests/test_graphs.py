"""Test the iterative operators against single-machine reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, count, pairwise
from random import Random

import pytest

from firmroll.operators import set_cover
from firmroll.operators.components import linked_groups
from firmroll.operators.itemsets import find_frequent_itemsets
from firmroll.operators.propagation import propagate_labels
from firmroll.plans import common_sql
from firmroll.plans.segments import segment_propagation
from tests.support import assert_same_rows, make_df, run_sql, collect_sorted_tuples


def most_common_value(values) -> str:
    return min(Counter(values).items(), key=lambda item: (-item[1], item[0]))[0]


def reference_label_propagation(nodes: list[tuple]) -> list[tuple]:
    labelled = {node: (label, 0) for node, _, label in nodes if label is not None}
    for step in count(1):
        votes = defaultdict(list)
        for node, items, _ in nodes:
            for item in items if node in labelled else ():
                votes[item].append(labelled[node][0])
        newly_labelled = {
            node: (
                most_common_value(
                    most_common_value(votes[item]) for item in items if item in votes
                ),
                step,
            )
            for node, items, _ in nodes
            if node not in labelled and votes.keys() & items
        }
        if not newly_labelled:
            return [(node, *labelled.get(node, (None, None))) for node, _, _ in nodes]
        labelled |= newly_labelled


def test_connected_components_handle_long_chain_and_hot_key_across_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    nodes = Random(1).sample(range(10_000), 1500)
    chain = nodes[:900]
    star = nodes[900:1400]
    isolated = nodes[1400:]
    members = [
        (node, token) for token, edge in enumerate(pairwise(chain)) for node in edge
    ]
    members += [(node, -1) for node in star * 2] + [
        (node, None) for node in isolated + star
    ]
    expected = [(node, min(chain), 900, 899) for node in chain]
    expected += [(node, min(star), 500, 1) for node in star] + [
        (n, n, 1, 0) for n in isolated
    ]
    assert_same_rows(
        linked_groups(make_df(spark, "node bigint, token int", members)), expected
    )


def test_label_propagation_matches_reference(spark):
    rng = Random(1)
    labels = [*"bažc" * 3, *[None] * 188]
    nodes = [
        (n, rng.sample(range(120), rng.randint(0, 3)), labels[n]) for n in range(200)
    ]
    expected = reference_label_propagation(nodes)
    assert {None, 0, 1, 2, 3} <= {step for _, _, step in expected}
    df = make_df(spark, "node int, items array<int>, label string", nodes)
    assert_same_rows(propagate_labels(df), expected)


def test_segments_propagate_from_companies_with_one_cached_label(spark, awkward):
    activities_sql = common_sql.search_fields("string_split(business_activity, '; ')")
    nodes_sql = f"""SELECT ico, {activities_sql} AS items, if(len(labels) = 1, labels[1], NULL) AS label
        FROM {common_sql.STORED_COMPANIES} LEFT JOIN {common_sql.CLEAN_CACHE} USING (ico)"""
    expected = reference_label_propagation(
        collect_sorted_tuples(run_sql(awkward, nodes_sql))
    )
    assert_same_rows(segment_propagation(spark, awkward), expected)


@pytest.mark.parametrize("shortlist", [3, 16])
def test_greedy_cover_is_independent_of_shortlist_size(spark, monkeypatch, shortlist):
    monkeypatch.setattr(set_cover, "SHORTLIST_SIZE", shortlist)
    rng = Random(shortlist)
    sets = [
        sorted(rng.sample("abcdefghijklmnopqrsž", rng.randint(0, 5))) for _ in range(40)
    ]
    uncovered, expected = [items for items in sets if items], []
    while uncovered:
        best_item = most_common_value(item for items in uncovered for item in items)
        gain = sum(best_item in items for items in uncovered)
        uncovered = [items for items in uncovered if best_item not in items]
        expected.append(
            (len(expected) + 1, best_item, gain, gain + sum(row[2] for row in expected))
        )
    df = make_df(spark, "terms array<string>", zip(sets))
    assert_same_rows(set_cover.greedy_cover(df, "terms", 20), expected)


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = Random(1)
    baskets = [sorted(rng.sample("abcdefghi", rng.randint(1, 6))) for _ in range(80)]
    baskets.append(sorted([*"abcdefghi", *(f"rare {n}" for n in range(20))]))
    counts = Counter(
        s for items in baskets for n in (2, 3, 4) for s in combinations(items, n)
    )
    members = [(owner, item) for owner, items in enumerate(baskets) for item in items]
    df = make_df(spark, "owner int, item string", members)
    itemsets_df = find_frequent_itemsets(df, "owner", "item", min_owners=5, max_size=4)
    assert_same_rows(
        itemsets_df, [(subset, n) for subset, n in counts.items() if n >= 5]
    )
