"""Near-duplicate document clustering with MinHash LSH over word shingles.

Documents with identical words are deduplicated into one node. Nodes whose signatures match in a
band share a bucket. To avoid all-pairs comparison, each bucket forms a star graph: its members are
compared only with a hub, the most central member. Every candidate edge is verified on the full
shingle sets.

A star misses pairs that are similar to each other but not to the hub, so members of buckets that
still span several components are resolved exactly by prefix filtering. Similar sets must share one
of their rarest shingles (Xiao et al., 2008). Those shingles define new buckets, and stars are added
to them a few at a time until each bucket holds a single component.
"""

from collections.abc import Callable
from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.errors import ConfigurationError
from firmroll.llm.batches import sum_arrays, text_udf
from firmroll.llm.rows import join_results, apply_bloom_filter, row_key
from firmroll.llm.shingles import OnePermutation, ShingleSets, band_hashes
from firmroll.llm.words import Words, group_sums, lengths_to_offsets
from firmroll.operators.components import (
    connected_components,
    extend_components,
    with_component,
)
from firmroll.operators.keyed import top_n_per_key
from firmroll.operators.skew import repartition_for_fan_out, skew_join
from firmroll.sources.scratch import (
    get_current_scratch,
    materialize,
    scratch_scope,
    eager_shuffle_cleanup,
)

# Number of hash bins for counting shingle frequencies. Results are exact for any shingle ordering;
# a better ordering only reduces the number of candidate edges.
FREQUENCY_CELLS = 1 << 18
# An unresolved bucket starts with STAR_GROWTH stars, growing by that factor per round up to a cap.
STAR_GROWTH, MAX_STARS_AT_ONCE = 4, 256


def group_similar(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    n_bands: int = 48,
    band_rows: int = 7,
) -> DataFrame:
    """Cluster near-duplicate documents and add ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the Jaccard similarity of their ASCII-lowercased shingle sets is at
    least ``min_percent`` percent, inclusive. ``component_id`` is the smallest id in the connected
    component, and ``kept`` is true if that is the row's own id. There are no false positives. A
    pair with similarity s is missed only if no band matches, which has probability
    ``(1 - s ** band_rows) ** n_bands``: by default 1e-5 at 0.8 and 3e-14 at 0.9.

    A text shorter than ``shingle_words`` is one shingle. A null or blank text has no shingles and
    matches nothing. Long texts are not truncated. Null ids sort last, and duplicate rows get
    identical results. Empty input gives empty output. Other columns are preserved unless their
    names collide with an output column.
    """
    if min(shingle_words, n_bands, band_rows) < 1 or not 0 < min_percent <= 100:
        raise ConfigurationError(
            "sizes must be positive and the similarity from 1 to 100 percent"
        )
    spark = docs.sparkSession
    hashing = OnePermutation.with_bins(n_bands * band_rows)
    sketch_udf = text_udf(
        partial(
            _compute_sketches,
            shingle_words=shingle_words,
            hashing=hashing,
            n_bands=n_bands,
        ),
        "digest binary, n_shingles long, buckets array<long>",
    )
    keyed_texts = docs.select(row_key().alias("key"), "text")
    outer_scratch = get_current_scratch(spark)
    with scratch_scope(spark), eager_shuffle_cleanup(spark):
        sketches = materialize(
            keyed_texts.withColumn("sketch", sketch_udf("text")).select(
                "key", "sketch.*"
            )
        )
        deduplicated = sketches.filter("n_shingles > 0").dropDuplicates(["digest"])
        nodes = materialize(
            deduplicated.withColumn("node", F.monotonically_increasing_id())
        )
        components = _find_similar_components(
            nodes, keyed_texts, shingle_words, min_percent
        )

        doc_digests = sketches.select("key", "digest", "n_shingles").distinct()
        doc_nodes = skew_join(
            doc_digests, nodes.select("digest", "node"), ["digest"], "left"
        )
        doc_components = materialize(
            with_component(doc_nodes.drop("digest"), components)
        )
        min_ids = doc_components.groupBy("component").agg(
            F.min("key.id").alias("first")
        )
        groups = skew_join(doc_components, min_ids, ["component"], "left")
        groups = groups.selectExpr(
            "key", "n_shingles", "coalesce(first, key.id) AS component_id"
        )
        grouped_docs = join_results(docs, outer_scratch.materialize(groups))
    return grouped_docs.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def _find_similar_components(
    nodes: DataFrame, keyed_texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return the ``component`` label of each ``node`` with at least one verified edge."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    members = materialize(
        skew_join(
            apply_bloom_filter(node_buckets, shared_buckets, "bucket"),
            shared_buckets,
            ["bucket"],
        )
    )
    # Sum bucket sizes: a document with many variants is in the largest bucket of nearly every band.
    centrality = members.groupBy("node").agg(F.sum("count").alias("centrality"))
    centrality = materialize(centrality.join(nodes.select("node", "key"), "node"))
    texts = skew_join(
        apply_bloom_filter(keyed_texts, centrality, "key"), centrality, ["key"]
    )
    texts = materialize(texts.select("node", "text").dropDuplicates(["node"]))
    verify_edges = partial(_confirmed, texts, shingle_words, min_percent)
    components = materialize(
        connected_components(verify_edges(_build_star_edges(members, centrality)))
    )

    unresolved_nodes = (
        _find_unresolved_members(members.drop("count"), components)
        .select("node")
        .distinct()
    )
    unresolved_texts = materialize(
        repartition_for_fan_out(texts.join(unresolved_nodes, "node"))
    )
    if unresolved_texts.isEmpty():
        return components
    prefix_members = materialize(
        _bucket_by_rare_shingles(unresolved_texts, shingle_words, min_percent)
    )
    return _resolve_buckets(prefix_members, components, verify_edges, min_percent)


def _build_star_edges(members: DataFrame, centrality: DataFrame) -> DataFrame:
    """Return at most one edge per node, to the most central hub among its buckets."""
    scored_members = members.join(centrality.select("node", "centrality"), "node")
    hubs = scored_members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("hub")
    )
    edges = skew_join(members, hubs, ["bucket"]).groupBy(F.col("node").alias("a"))
    return edges.agg(F.max("hub")["node"].alias("b")).filter("a != b")


def _confirmed(
    texts: DataFrame, shingle_words: int, min_percent: int, edges: DataFrame
) -> DataFrame:
    """Return the edges (``a``, ``b``) whose full shingle sets meet the Jaccard threshold."""

    def is_similar(*text_columns: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(text_columns).dictionary_encode()
        sets = _build_shingle_sets(encoded.dictionary, shingle_words)
        a, b = encoded.indices.to_numpy().astype(np.int64).reshape(2, -1)
        return pa.array(
            _meets_jaccard_threshold(
                sets.overlaps(a, b), sets.sizes[a] + sets.sizes[b], min_percent
            )
        )

    edges = repartition_for_fan_out(edges)
    for endpoint in "ab":
        edges = skew_join(edges, texts.toDF(endpoint, f"text_{endpoint}"), [endpoint])
    return edges.filter(text_udf(is_similar, "boolean")("text_a", "text_b")).select(
        "a", "b"
    )


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, min_percent: int
) -> Column | np.ndarray:
    return 100 * overlap >= min_percent * (size_sum - overlap)


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    ``outsider`` flags members that are not in their bucket's largest component.
    """
    labelled = with_component(members, components)
    largest = F.max(F.struct("count", "component"))["component"].alias("largest")
    buckets = labelled.groupBy("bucket", "component").count().groupBy("bucket")
    unresolved_buckets = buckets.agg(largest, F.count("*").alias("n_groups")).filter(
        "n_groups > 1"
    )
    unresolved_members = skew_join(labelled, unresolved_buckets, ["bucket"])
    return unresolved_members.selectExpr(
        *labelled.columns, "component != largest AS outsider"
    )


def _resolve_buckets(
    members: DataFrame,
    components: DataFrame,
    verify_edges: Callable[[DataFrame], DataFrame],
    min_percent: int,
) -> DataFrame:
    """Merge components by using ``outsider`` members as hubs and removing them until none remain.

    Every edge between two components has an ``outsider`` endpoint, so a large component of near
    duplicates is never compared with itself. Members that cannot meet the threshold even against
    the smallest set in their bucket are pruned, which drops texts that only share boilerplate.
    """
    columns = ["bucket", "node", "size", "reach"]
    n_stars = STAR_GROWTH
    while True:
        min_sizes = members.groupBy("bucket").agg(F.min("size").alias("smallest"))
        is_candidate = _meets_jaccard_threshold(
            F.col("reach"), F.expr("size + smallest"), min_percent
        )
        candidates = (
            skew_join(members, min_sizes, ["bucket"])
            .filter(is_candidate)
            .select(*columns)
        )
        members = materialize(
            _find_unresolved_members(materialize(candidates), components)
        )
        if members.isEmpty():
            return components
        hub_candidates = members.filter("outsider")
        hubs = materialize(
            top_n_per_key(hub_candidates, ["bucket"], ["size", "node"], n_stars, "turn")
        )
        edges = (
            skew_join(
                members, hubs.select("bucket", F.struct("*").alias("hub")), ["bucket"]
            )
            .filter("component != hub.component")
            .filter(
                _meets_jaccard_threshold(
                    F.least("reach", "hub.reach"),
                    F.expr("size + hub.size"),
                    min_percent,
                )
            )
            .selectExpr("least(node, hub.node) AS a", "greatest(node, hub.node) AS b")
        )
        components = extend_components(components, verify_edges(edges.distinct()))
        if hubs.count() == hub_candidates.count():
            return components
        members = members.join(hubs, ["bucket", "node"], "left_anti")
        n_stars = min(n_stars * STAR_GROWTH, MAX_STARS_AT_ONCE)


def _bucket_by_rare_shingles(
    texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Assign each ``node``, with its set ``size``, to a ``bucket`` for each of its rarest shingles.

    ``reach`` counts that shingle and the more frequent ones in the set. It is an upper bound on the
    overlap with any set for which this is the rarest shared shingle.
    """

    def get_frequency_bins(sets: ShingleSets) -> np.ndarray:
        return (sets.hashes % FREQUENCY_CELLS).astype(np.int64)

    def count_shingles(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(
            totals,
            get_frequency_bins(_build_shingle_sets(batch["text"], shingle_words)),
            1,
        )

    def extract_prefixes(batch_texts: pa.Array) -> pa.Array:
        sets = _build_shingle_sets(batch_texts, shingle_words)
        frequency = frequencies[get_frequency_bins(sets)]
        order = np.lexsort((sets.hashes, frequency, sets.members >> 32))
        sizes = np.repeat(sets.sizes, sets.sizes)
        max_overlap = np.repeat(np.cumsum(sets.sizes), sets.sizes) - np.arange(
            len(order)
        )
        mask = (100 * max_overlap >= min_percent * sizes) & (frequency[order] > 1)
        fields = [
            sets.hashes[order][mask].view(np.int64),
            sizes[mask],
            max_overlap[mask],
        ]
        entries = pa.StructArray.from_arrays(fields, ["bucket", "size", "reach"])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(group_sums(mask, sets.sizes)), entries
        )

    frequencies = sum_arrays(texts.select("text"), (FREQUENCY_CELLS,), count_shingles)
    prefix_udf = text_udf(
        extract_prefixes, "array<struct<bucket: long, size: long, reach: long>>"
    )
    return texts.withColumn("entries", prefix_udf("text")).select(
        "node", F.inline("entries")
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    return ShingleSets.of(Words.of(pc.ascii_lower(texts)), shingle_words)


def _compute_sketches(
    texts: pa.Array, shingle_words: int, hashing: OnePermutation, n_bands: int
) -> pa.StructArray:
    words = Words.of(pc.ascii_lower(texts))
    sets = ShingleSets.of(words, shingle_words)
    spans = pairwise(words.offsets[lengths_to_offsets(words.counts)].tolist())
    digests = pa.array(
        [sha256(words.data[start:end]).digest() for start, end in spans], pa.binary()
    )
    buckets = band_hashes(hashing.signatures(sets), n_bands).ravel()
    bucket_lists = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * n_bands, buckets
    )
    field_names = ["digest", "n_shingles", "buckets"]
    return pa.StructArray.from_arrays([digests, sets.sizes, bucket_lists], field_names)
