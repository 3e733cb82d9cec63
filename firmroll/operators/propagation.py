"""Label propagation between nodes connected by shared items."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.operators.keyed import union_all
from firmroll.operators.skew import skew_join
from firmroll.sources.scratch import materialize


def propagate_labels(nodes: DataFrame) -> DataFrame:
    """Label every reachable ``node`` and record the ``step`` in which it was labelled.

    Each node has an array of distinct ``items`` and an optional seed ``label`` (step 0). In each
    step, an item takes the most frequent label of its labelled nodes, and then an unlabelled node
    takes the most frequent label of its items. Ties go to the label that sorts first. ``label``
    and ``step`` are null for unreachable nodes.

    All nodes that share an item with a labelled node are labelled in the next step. Only the
    frontier (the most recently labelled nodes) can therefore affect the remaining nodes, and each
    step reads fewer rows.
    """
    most_frequent_label = F.mode("label", deterministic=True).alias("label")
    state = materialize(nodes.select("node", "items", "label"))
    results = []
    for step in count():
        frontier = state.filter("label IS NOT NULL")
        unlabelled = state.filter("label IS NULL")
        if frontier.isEmpty():
            unreachable = unlabelled.select(
                "node", "label", F.lit(None).cast("int").alias("step")
            )
            return union_all([*results, unreachable])
        results.append(frontier.select("node", "label", F.lit(step).alias("step")))
        votes = frontier.select(F.explode("items").alias("item"), "label")
        unlabelled_edges = unlabelled.select(
            "node", F.explode_outer("items").alias("item")
        )
        state = materialize(
            skew_join(
                unlabelled_edges,
                votes.groupBy("item").agg(most_frequent_label),
                ["item"],
                "left",
            )
            .groupBy("node")
            .agg(F.collect_list("item").alias("items"), most_frequent_label)
        )
