"""Connected components, by randomized contraction (Bögeholz, Brand and Todor, 2020).

Each iteration maps every node to a representative with a low pseudo-random priority and drops the
resulting self-loops. The graph shrinks by a constant factor per iteration, so even a long path
takes a logarithmic number of iterations. Representatives are chosen among the nodes connected
within one task's edges, which shrinks the graph far faster than using only direct neighbours.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.operators.skew import skew_join
from firmroll.sources.scratch import Scratch, materialize

# Maximum number of Arrow batches of edges that a task holds in memory at a time.
BATCHES_IN_MEMORY = 100


def linked_groups(node_tokens: DataFrame) -> DataFrame:
    """Group nodes that share a token, directly or transitively.

    ``node_tokens`` pairs a ``node`` with a ``token``; null tokens create no edges. Returns one row
    per node, with its group's minimum node (``first_node``), ``n_nodes`` and ``n_tokens``.
    """
    tokens = node_tokens.filter("token IS NOT NULL")
    # Connect each token's nodes to the minimum one: one edge per node instead of one per pair.
    hubs = tokens.groupBy("token").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    edges = skew_join(tokens, hubs.filter("hub != last"), ["token"]).selectExpr(
        "node AS a", "hub AS b"
    )
    nodes = materialize(
        node_tokens.selectExpr("node", "0 AS n_tokens")
        .unionByName(hubs.selectExpr("hub AS node", "1 AS n_tokens"))
        .groupBy("node")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .join(connected_components(edges), "node", "left")
    )
    connected = nodes.filter("component IS NOT NULL")
    groups = connected.groupBy("component").agg(
        F.min("node").alias("first_node"),
        F.count("*").alias("n_nodes"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    isolated = nodes.filter("component IS NULL").selectExpr(
        "node", "node AS first_node", "1L AS n_nodes", "n_tokens"
    )
    grouped = skew_join(connected.select("node", "component"), groups, ["component"])
    return isolated.unionByName(grouped.drop("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` ID per ``node`` for the edges (``a``, ``b``), ignoring self-loops."""
    mappings = []
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.materialize(edges.filter("a != b"))
        for seed in count():
            mappings.append(materialize(_find_representatives(edges, seed)))
            edges = scratch.materialize(_contract_edges(edges, mappings[-1]))
            if edges.isEmpty():
                break
    components = mappings.pop().withColumnRenamed("leader", "component")
    for mapping in reversed(mappings):
        joined = skew_join(
            mapping, components.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        components = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    joined = skew_join(df, components, ["node"], "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def extend_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by additional edges.

    The edges are materialized before any shuffle, so they can safely depend on row order within a
    task: a retry after executor loss cannot mix edges from different attempts.
    """
    edges = materialize(edges)
    for endpoint in "ab":
        labelled = with_component(edges.withColumnRenamed(endpoint, "node"), components)
        edges = labelled.drop("node").withColumnRenamed("component", endpoint)
    edges = materialize(edges.filter("a != b"))
    if edges.isEmpty():
        return components
    existing_edges = components.selectExpr("node AS a", "component AS b")
    return materialize(connected_components(existing_edges.unionByName(edges)))


def lowest_connected(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum node in each node's component, for in-memory edges with 0-based IDs."""
    parent = np.arange(n_nodes)
    while np.any(parent[a] != parent[b]):
        low, high = np.sort([parent[a], parent[b]], axis=0)
        np.minimum.at(parent, high, low)
        while np.any(parent[parent] != parent):
            parent = parent[parent]
    return parent


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    for endpoint in "ab":
        mapping = representatives.selectExpr(
            f"node AS {endpoint}", f"leader AS leader_{endpoint}"
        )
        edges = skew_join(edges, mapping, [endpoint])
    return (
        edges.filter("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``leader``: the lowest-priority node connected to it in any task."""

    def find_local_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, BATCHES_IN_MEMORY)):
            table = pa.Table.from_batches(buffered)
            endpoints = pa.concat_arrays(
                table["a"].chunks + table["b"].chunks
            ).dictionary_encode()
            priority = np.empty(len(endpoints.dictionary), np.int64)
            priority[endpoints.indices] = np.concatenate(
                [table["priority_a"], table["priority_b"]]
            )
            by_priority = np.argsort(priority)
            a, b = np.argsort(by_priority)[endpoints.indices].reshape(2, -1)
            roots = lowest_connected(len(by_priority), a, b)
            nodes = endpoints.dictionary.take(by_priority)
            yield pa.record_batch({"node": nodes, "leader": nodes.take(roots)})

    node_type = edges.schema["a"].dataType.simpleString()
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").hint(
        "rebalance", "a"
    )
    priorities = {
        f"priority_{endpoint}": F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab"
    }
    return (
        symmetric_edges.withColumns(priorities)
        .mapInArrow(find_local_representatives, f"node {node_type}, leader {node_type}")
        .groupBy("node")
        .agg(F.min_by("leader", F.xxhash64("leader", F.lit(seed))).alias("leader"))
    )
