"""Near-duplicate grouping with SimHash fingerprints (Charikar, 2002) and BK-tree search.

Identical fingerprints collapse into one node. Each node is replicated to several shards, keyed by
subsets of its bits, so that any two nodes within the distance threshold share a shard (Manku, Jain
and Das Sarma, 2007). Each shard is indexed as BK-trees of bounded size, and every tree is probed
with its own nodes. If a shard has a few trees, they are broadcast to the tasks that hold its other
nodes. A skewed shard, such as one caused by templated pages, is instead resharded on the bits that
still vary within it.

Tasks reduce their matches to one edge per fingerprint rather than emitting every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from firmroll.errors import ConfigurationError
from firmroll.llm.batches import text_udf
from firmroll.llm.bk_trees import Forest
from firmroll.llm.rows import join_results, row_key, temp_column_name
from firmroll.llm.words import Words, lengths_to_offsets, concat_ranges
from firmroll.operators.components import (
    connected_components,
    extend_components,
    lowest_connected,
    with_component,
)
from firmroll.operators.skew import skew_join
from firmroll.sources.scratch import get_current_scratch, materialize, scratch_scope

BITS = 64
HASH_SEED = 42
MAX_DISTANCE = 16
# Target average shard size. Shard keys are widened to reach it, at the cost of more replication.
SHARD_SIZE = 256
MAX_KEY_BLOCKS = 4


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint of a text as a signed long.

    A bit is set if it is set in more than half of the shingle hashes; ties give 0. ASCII letters
    are lowercased first. A text with fewer than ``shingle_words`` words is a single shingle. Null
    texts and texts without words have the fingerprint 0.
    """
    return text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def group_near_duplicates(docs: DataFrame, **settings: int) -> DataFrame:
    """Add the ``fingerprint``, ``component_id`` and ``is_first`` columns to each document.

    See ``find_groups`` for the settings and the handling of nulls, empty texts and ties. Long texts
    are not truncated, and duplicate rows get identical results. Empty input gives empty output.
    Other columns are preserved unless their names collide with an output column.
    """
    return join_results(docs, find_groups(docs, **settings))


def deduplicate_documents(docs: DataFrame, **settings: int) -> DataFrame:
    """Keep exactly one row for the first document of each group, preserving the input schema."""
    join_keys = [temp_column_name() for _ in range(3)]

    def flatten_key(key: Column) -> dict[str, Column]:
        return dict(
            zip(
                join_keys,
                [F.nvl(key["id"], F.lit(0)), F.isnull(key["id"]), key["digest"]],
            )
        )

    first_docs = (
        find_groups(docs, **settings)
        .filter("is_first")
        .withColumns(flatten_key(F.col("key")))
    )
    # Joining on a struct adds a cast. Flat keys let the join and deduplication share one shuffle.
    retained = docs.withColumns(flatten_key(row_key())).join(
        first_docs.select(join_keys), join_keys, "left_semi"
    )
    return retained.dropDuplicates(join_keys).drop(*join_keys)


def find_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_tree_size: int = 2048,
    max_broadcast_nodes: int = 2_000_000,
) -> DataFrame:
    """Return ``key``, ``fingerprint``, ``component_id`` and ``is_first`` per distinct document.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``, and each connected component is labelled with its smallest id. Null and empty
    texts are matched like any other. Null ids sort last, so they label a component only if it has
    no other id. If the smallest id has several texts, a hash breaks the tie.

    The last two parameters affect only how the work is distributed: if the trees total more than
    ``max_broadcast_nodes`` nodes, a shuffle join replaces the broadcast join.
    """
    if shingle_words < 1 or max_tree_size < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ConfigurationError(
            f"sizes must be positive and the distance at most {MAX_DISTANCE}"
        )
    spark = docs.sparkSession
    simhash = fingerprint(F.col("text"), shingle_words)
    outer_scratch = get_current_scratch(spark)
    with scratch_scope(spark):
        doc_nodes = materialize(
            docs.select(row_key().alias("key"), simhash.alias("node")).distinct()
        )
        nodes = materialize(doc_nodes.select("node").distinct())
        components = group_fingerprints(
            nodes, max_distance, max_tree_size, max_broadcast_nodes
        )
        labelled = materialize(with_component(doc_nodes, components))
        first_key = F.min(F.struct(F.isnull("key.id"), "key"))["key"].alias("first")
        groups = skew_join(
            labelled, labelled.groupBy("component").agg(first_key), ["component"]
        ).selectExpr(
            "key",
            "node AS fingerprint",
            "first.id AS component_id",
            "key = first AS is_first",
        )
        return outer_scratch.materialize(groups)


def group_fingerprints(
    nodes: DataFrame, max_distance: int, max_tree_size: int, max_broadcast_nodes: int
) -> DataFrame:
    """Cluster distinct fingerprints, returning the ``component`` of each ``node`` with an edge."""
    masks = F.array(*map(F.lit, shard_masks(nodes.count(), max_distance))).cast(
        "array<long>"
    )
    trees = _build_shard_trees(nodes.withColumn("masks", masks), max_tree_size)
    components = materialize(
        connected_components(_links(_with_self_probes(trees), max_distance))
    )
    while True:
        multi_tree_shards = (
            trees.groupBy("shard").count().filter("count > 1").select("shard")
        )
        pending_trees = materialize(skew_join(trees, multi_tree_shards, ["shard"]))
        probes = materialize(
            _probes_outside_largest_component(pending_trees, components)
        )
        if probes.isEmpty():
            return components
        skewed_shards = materialize(
            _find_shards_to_split(pending_trees, probes, max_distance)
        )
        lookup_trees = skew_join(pending_trees, skewed_shards, ["shard"], "left_anti")
        if (
            lookup_trees.agg(F.sum(F.size("nodes"))).first()[0] or 0
        ) <= max_broadcast_nodes:
            lookup_trees = F.broadcast(lookup_trees)
        searches = (
            probes.join(lookup_trees, "shard").filter("root != nodes[0]").drop("root")
        )
        if skewed_shards.isEmpty():
            return extend_components(components, _links(searches, max_distance))
        skewed_nodes = skew_join(pending_trees, skewed_shards, ["shard"]).withColumn(
            "node", F.explode("nodes")
        )
        trees = _build_shard_trees(skewed_nodes, max_tree_size)
        searches = searches.unionByName(_with_self_probes(trees))
        components = extend_components(components, _links(searches, max_distance))


def shard_masks(n_nodes: int, max_distance: int) -> list[int]:
    """Return bit masks, as signed longs, such that near-duplicates match under at least one.

    When split into ``max_distance + k`` blocks, two fingerprints within ``max_distance`` bits of
    each other have at least ``k`` blocks in common.
    """
    for key_blocks in range(1, MAX_KEY_BLOCKS + 1):
        n_blocks = max_distance + key_blocks
        if n_nodes <= SHARD_SIZE * 2 ** (BITS * key_blocks // n_blocks):
            break
    blocks = [
        sum(1 << bit for bit in range(start, BITS, n_blocks))
        for start in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_shard_trees(nodes: DataFrame, max_size: int) -> DataFrame:
    """Assign each ``node`` to one shard per mask in ``masks`` and build each shard's BK-trees."""
    return materialize(
        nodes.select(F.explode("masks").alias("mask"), "node")
        .selectExpr("struct(mask, node & mask AS bits) AS shard", "node")
        # Range partitioning splits even a shard with a third of all rows, and keeps nearby values
        # together.
        .orderBy("shard.mask", "shard.bits", "node")
        .mapInArrow(
            partial(_build_tree_batches, max_size=max_size),
            "shard struct<mask:long,bits:long>, nodes array<long>, parents array<long>",
        )
    )


def _with_self_probes(trees: DataFrame) -> DataFrame:
    return trees.filter("size(nodes) > 1").withColumn("probes", F.col("nodes"))


def _find_shards_to_split(
    trees: DataFrame, probes: DataFrame, max_distance: int
) -> DataFrame:
    """Return the shards that would need fewer searches if resharded, with their new ``masks``.

    The bits that vary within a shard are split into ``max_distance + 1`` blocks, so near-duplicates
    match on at least one block. This helps only if a block's cardinality far exceeds the number of
    blocks.
    """
    n_blocks = max_distance + 1
    shards = trees.select(
        "shard", F.posexplode("nodes").alias("place", "node")
    ).groupBy("shard")
    shard_stats = shards.agg(
        F.expr("count(*) AS n_nodes"),
        F.expr("count_if(place = 0) AS n_trees"),
        F.expr("bit_or(node) ^ bit_and(node) AS varying"),
    )
    probe_counts = probes.groupBy("shard").agg(F.expr("sum(size(probes)) AS n_probes"))
    bits = "filter(sequence(0, 63), bit -> bit_get(varying, bit) = 1)"
    block = f"filter({bits}, (bit, turn) -> turn % {n_blocks} = block)"
    mask = f"aggregate({block}, ~varying, (mask, bit) -> mask | shiftleft(1L, bit))"
    return (
        shard_stats.join(probe_counts, "shard")
        .filter(f"n_probes * (n_trees - 1) > {n_blocks} * n_nodes")
        .filter(F.bit_count("varying") >= n_blocks * (2 * n_blocks).bit_length())
        .selectExpr(
            "shard", f"transform(sequence(0, {max_distance}), block -> {mask}) AS masks"
        )
    )


def _probes_outside_largest_component(
    trees: DataFrame, components: DataFrame
) -> DataFrame:
    """Collect each tree's ``probes``: its nodes outside the shard's current largest component.

    Any edge between two components has at least one such endpoint, so a large cluster of
    near-duplicates that is already connected need not be compared with itself.
    """
    nodes = trees.select(
        "shard", F.col("nodes")[0].alias("root"), F.explode("nodes").alias("node")
    )
    labelled_nodes = with_component(nodes, components)
    component_sizes = labelled_nodes.groupBy("shard", "component").count()
    largest = F.max(F.struct("count", "component"))["component"].alias("largest")
    return (
        skew_join(
            labelled_nodes, component_sizes.groupBy("shard").agg(largest), ["shard"]
        )
        .filter("component != largest")
        .groupBy("shard", "root")
        .agg(F.collect_list("node").alias("probes"))
    )


def _build_tree_batches(
    batches: Iterator[pa.RecordBatch], max_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks, bits = (field.to_numpy() for field in batch["shard"].flatten())
        is_root = (masks != np.roll(masks, 1)) | (bits != np.roll(bits, 1))
        indices = np.arange(len(batch))
        roots = np.flatnonzero(
            (indices - np.maximum.accumulate(indices * is_root)) % max_size == 0
        )
        offsets = np.append(roots, len(batch))
        forest = Forest.grow(batch["node"].to_numpy(), np.diff(offsets))
        lists = [
            pa.ListArray.from_arrays(offsets, arr)
            for arr in (forest.values, forest.parents)
        ]
        yield pa.record_batch(
            [batch["shard"].take(roots), *lists], ["shard", "nodes", "parents"]
        )


def _links(searches: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) connecting each row's ``probes`` to their matches in its tree."""

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, parents, probes = (
                column.flatten().to_numpy() for column in batch.columns
            )
            forest = Forest(nodes, parents, batch["nodes"].value_lengths().to_numpy())
            tree_indices = pc.list_parent_indices(batch["probes"]).to_numpy()
            values, inverse = np.unique(
                np.concatenate([probes, nodes]), return_inverse=True
            )
            labels = np.arange(len(values))
            for probe, node in forest.search(probes, tree_indices, max_distance):
                endpoints = labels[inverse[probe]], labels[inverse[len(probes) + node]]
                if np.any(endpoints[0] != endpoints[1]):
                    labels = lowest_connected(len(values), *endpoints)[labels]
            non_roots = np.flatnonzero(labels != np.arange(len(values)))
            yield pa.record_batch(
                {"a": values[non_roots], "b": values[labels[non_roots]]}
            )

    return searches.select("nodes", "parents", "probes").mapInArrow(
        search_trees, "a long, b long"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], n_shingles)
    shingles = words.phrases(starts, starts + np.repeat(lengths, n_shingles))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )
    # A per-text histogram of each hash byte gives the counts for eight bits at once.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
