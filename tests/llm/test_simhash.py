import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from firmroll.llm import bk_trees, queries
from firmroll.llm import simhash as operator
from firmroll.llm.bk_trees import Forest
from firmroll.llm.simhash import (
    group_fingerprints,
    group_near_duplicates,
    deduplicate_documents,
    shard_masks,
)
from tests.llm.support import (
    documents,
    collect_and_check_passthrough,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    get_explain_output,
    make_df,
    read_rows,
    get_sample_folder,
    collect_sorted_tuples,
)


def simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[n : n + 4]), 42) for n in shingle_starts],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def group_by_hamming_distance(hashes: set[int], max_distance: int) -> set[frozenset]:
    groups = set()
    for value in hashes:
        matching_groups = {
            g
            for g in groups
            if any((value ^ other).bit_count() <= max_distance for other in g)
        }
        groups = groups - matching_groups | {frozenset([value]).union(*matching_groups)}
    return groups


def make_clustered_hashes(rng: Random) -> set[int]:
    """Generate random walks of bit flips, plus one dense cluster holding a third of the hashes."""
    hashes, centre = set(), rng.getrandbits(64)
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            hashes.add(value)
    flip_masks = (sum(1 << bit for bit in rng.sample(range(40), 4)) for _ in range(200))
    return hashes | {centre ^ mask for mask in flip_masks}


def to_signed_int64(values) -> np.ndarray:
    return np.array(list(values), np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 4])
def test_bk_tree_search_is_exact_and_prunes_most_nodes(monkeypatch, radius):
    hashes = to_signed_int64(make_clustered_hashes(Random(1)))
    tree_sizes = np.array([1, 99, len(hashes) - 100])
    tree_ids = np.repeat(range(3), tree_sizes)
    forest = Forest.grow(hashes, tree_sizes)
    is_match = (bk_trees.hamming(hashes[:, None], hashes) <= radius) & (
        tree_ids[:, None] == tree_ids
    )
    original_hamming = bk_trees.hamming
    comparison_counts = []
    monkeypatch.setattr(bk_trees, "MAX_FRONTIER", 5000)
    monkeypatch.setattr(
        bk_trees,
        "hamming",
        lambda a, b: comparison_counts.append(len(a)) or original_hamming(a, b),
    )
    actual = [
        pair
        for batch in forest.search(hashes, tree_ids, radius)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == list(zip(*np.nonzero(is_match)))
    assert sum(comparison_counts) < (tree_sizes**2).sum() / 3


@pytest.mark.parametrize(
    ("n_nodes", "n_masks"), [(10**3, 5), (10**8, 15), (10**10, 35)]
)
def test_hashes_within_max_distance_share_a_shard_at_any_scale(n_nodes, n_masks):
    masks = shard_masks(n_nodes, 4)
    assert len(masks) == n_masks
    for bits in combinations([*range(9), 63], 4):
        assert any(sum(1 << bit for bit in bits) & mask == 0 for mask in masks)


@pytest.mark.parametrize(
    ("max_tree_size", "max_broadcast_nodes"), [(2048, 0), (5, 10**6), (1, 0)]
)
def test_groups_match_brute_force_for_any_tree_size(
    spark, max_tree_size, max_broadcast_nodes
):
    hashes = make_clustered_hashes(Random(max_tree_size))
    nodes_df = make_df(spark, "node long", zip(to_signed_int64(hashes).tolist()))
    rows = collect_sorted_tuples(
        group_fingerprints(nodes_df, 4, max_tree_size, max_broadcast_nodes)
    )
    actual = {
        frozenset(
            node % 2**64 for node, node_component in rows if node_component == component
        )
        for _, component in rows
    }
    assert actual == {
        group for group in group_by_hamming_distance(hashes, 4) if len(group) > 1
    }


def test_unlinked_fingerprints_in_skewed_shards_do_not_probe_every_tree(
    spark, monkeypatch
):
    original_links = operator._links
    probe_counts = []
    rng = Random(1)

    def links_spy(df, max_distance):
        probe_counts.append(df.selectExpr("coalesce(sum(size(probes)), 0)").first()[0])
        return original_links(df, max_distance)

    monkeypatch.setattr(operator, "_links", links_spy)
    hashes = to_signed_int64(
        {sum(1 << n for n in rng.sample(range(64), 9)) for _ in range(8000)}
    )
    groups_df = group_fingerprints(
        make_df(spark, "node long", zip(hashes.tolist())), 4, 16, 10**6
    )
    # Searching every tree in a fingerprint's shards would take about 60 probes per fingerprint.
    assert sum(probe_counts) <= 25 * len(hashes)
    linked_hashes = {
        int(value) % 2**64
        for value in hashes
        if (bk_trees.hamming(hashes, value) <= 4).sum() > 1
    }
    components = collect_sorted_tuples(
        groups_df.groupBy("component").agg({"node": "collect_list"})
    )
    assert {
        frozenset(node % 2**64 for node in nodes) for _, nodes in components
    } == group_by_hamming_distance(linked_hashes, 4)


def test_deduplication_shuffles_text_column_once(spark, sample, configure):
    deduped_df = deduplicate_documents(
        queries.read_corpus_table(spark, sample, "documents")
    )
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        len(re.findall(r"\) Exchange\nInput.*\btext#", get_explain_output(deduped_df)))
        == 1
    )


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "fingerprint", "component_id"
    )
    grouped_df = group_near_duplicates(docs_df)
    rows = collect_and_check_passthrough(grouped_df, len(make_edge_case_rows()))
    assert all(row["fingerprint"] % 2**64 == simhash(row["text"]) for row in rows)
    duplicates = {
        (row["doc_id"], row["component_id"]) for row in rows if not row["is_first"]
    }
    assert duplicates == {(2, 1), (3, 1), (None, 1), (9, 8), (None, 8), (9, -10)}
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_keeps_one_row_per_group_even_with_identical_rows(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (1, "other"),
        (None, "third"),
        (None, "third"),
    ]
    deduped_df = deduplicate_documents(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(deduped_df, [(1, "a b"), (1, "other"), (None, "third")])


def test_near_duplicate_groups_query_matches_brute_force(spark):
    folder = get_sample_folder("sf0.01")
    hash_by_id = {
        row["doc_id"]: simhash(row["text"]) for row in read_rows(folder, "documents")
    }
    expected = []
    for group in group_by_hamming_distance(set(hash_by_id.values()), 4):
        member_ids = [doc_id for doc_id, value in hash_by_id.items() if value in group]
        expected += [
            (doc_id, f"{hash_by_id[doc_id]:016x}", min(member_ids))
            for doc_id in member_ids
        ]
    assert_same_rows(queries.near_duplicate_groups(spark, folder), expected)
