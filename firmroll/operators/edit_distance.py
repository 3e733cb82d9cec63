"""An exact similarity join for strings within edit distance 2.

Each target is split into eight segments. Two edits affect at most two of them, so a matching query
contains the other six unchanged, possibly slightly shifted. Both sides hash every choice of six
segments into a signature, and only strings that share a signature are compared.

Many targets can share a signature, such as short names followed by the same long legal form. Their
differences, and all edits, then lie in the two omitted segments. Those segments are recursively
split and hashed within that group until no hot signatures remain.
"""

from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.operators.keyed import union_all
from firmroll.operators.skew import repartition_for_fan_out, skew_join
from firmroll.sources.scratch import materialize

MAX_DISTANCE = 2
PIECES = 8
# A signature with more targets than this is a hot key and is split further instead of joined.
MAX_TARGETS = 16


def _generate_signatures(
    df: DataFrame, text_col: str, growths: tuple[int, ...]
) -> DataFrame:
    """Generate a ``signature`` per pair of omitted segments and combination of length changes.

    ``part`` holds the full text, or the segments omitted by the previous ``signature``. Both
    columns are overwritten.
    """
    layouts = {}
    for (a, b), growth_a, growth_b in product(
        combinations(range(PIECES), 2), growths, growths
    ):
        # Adjacent segments have nothing between them, so only their total length change matters.
        layout_key = (a, b, growth_a + growth_b, growth_a if b > a + 1 else None)
        layouts[layout_key] = (
            f"struct({a} a, {b} b, {growth_a} shift, {growth_a + growth_b} growth)"
        )
    exploded = (
        repartition_for_fan_out(df)
        .withColumn("size", F.length("part"))
        .selectExpr("*", f"inline(array({', '.join(layouts.values())}))")
    )
    a, b, shift, growth, size = map(F.col, ("a", "b", "shift", "growth", "size"))
    target_size = size - growth

    def start_offset(segment: Column) -> Column:
        return (segment * target_size / PIECES).cast("int")

    offsets = [
        F.lit(0),
        start_offset(a),
        start_offset(a + 1) + shift,
        start_offset(b) + shift,
    ]
    offsets += [start_offset(b + 1) + growth, size]
    prefix, segment_a, middle, segment_b, suffix = (
        F.substring("part", start + 1, end - start) for start, end in pairwise(offsets)
    )
    merged_segment = F.substring("part", offsets[1] + 1, offsets[4] - offsets[1])
    return exploded.select(
        text_col,
        F.xxhash64("signature", target_size, a, b, prefix, middle, suffix).alias(
            "signature"
        ),
        F.when(b == a + 1, merged_segment)
        .otherwise(F.concat(segment_a, segment_b))
        .alias("part"),
    )


def find_candidate_pairs(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return candidate (``query``, ``target``) pairs to compare. May return duplicates."""
    probes, index = (
        df.select(text_col)
        .distinct()
        .selectExpr(text_col, "0L AS signature", f"{text_col} AS part")
        for df, text_col in ((queries, "query"), (targets, "target"))
    )
    join_key, candidate_dfs = ["signature"], []
    while True:
        probes = _generate_signatures(probes, "query", growths=(-1, 0, 1))
        index = _generate_signatures(index, "target", growths=(0,))
        # Targets differing in at most MAX_DISTANCE characters all match each other; don't split them.
        splittable = (
            index.filter(F.length("part") > MAX_DISTANCE).groupBy(*join_key).count()
        )
        hot_keys = materialize(
            splittable.filter(F.col("count") > MAX_TARGETS).select(*join_key)
        )
        is_last = hot_keys.isEmpty()
        cold_index = (
            index if is_last else skew_join(index, hot_keys, join_key, "left_anti")
        )
        # Force a sort-merge join: the planner is unaware of the fan-out and might broadcast a side.
        candidate_dfs.append(
            probes.hint("merge").join(cold_index, join_key).select("query", "target")
        )
        if is_last:
            return union_all(candidate_dfs)
        probes = materialize(
            skew_join(probes, hot_keys, join_key, "left_semi").distinct()
        )
        index = materialize(
            skew_join(index, probes.select(*join_key), join_key, "left_semi")
        )


def find_fuzzy_matches(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return distinct (``query``, ``target``) pairs with a Levenshtein ``distance`` of at most 2."""
    distance = F.levenshtein("query", "target", MAX_DISTANCE)
    candidates = find_candidate_pairs(queries, targets).distinct()
    return candidates.withColumn("distance", distance).filter("distance >= 0")
