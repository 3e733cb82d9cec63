"""Operators on integer intervals, such as ranges of days or microseconds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmroll.operators.skew import skew_join, split_large_groups

# Maximum number of intervals per key to collect into an array and compare within a single row.
MAX_SPANS_IN_ROW = 200


def merge_intervals(
    intervals: DataFrame, key_cols: Sequence[str], max_gap: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's ``[first, last]`` intervals that are at most ``max_gap`` apart.

    The columns in ``sum_cols`` are summed. Intervals that start in the same bucket of width
    ``max_gap`` always merge, so they are pre-aggregated before the shuffle. This limits the window
    input to one row per key and bucket, even for hot keys.
    """
    agg_exprs = [F.min("first").alias("first"), F.max("last").alias("last")]
    agg_exprs += [F.sum(name).alias(name) for name in sum_cols]
    bucket = F.col("first") - F.pmod("first", F.lit(max_gap))
    window = Window.partitionBy(*key_cols).orderBy("first")
    prev_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    run_start = F.when(
        prev_end.isNull() | (F.col("first") - prev_end > max_gap), F.col("first")
    )
    return (
        intervals.groupBy(*key_cols, bucket.alias("_stretch"))
        .agg(*agg_exprs)
        .withColumn("_run_start", run_start)
        .withColumn("_run", F.max("_run_start").over(window))
        .groupBy(*key_cols, "_run")
        .agg(*agg_exprs)
        .drop("_run")
    )


def overlay(intervals: DataFrame, key_col: str, layers: Sequence[str]) -> DataFrame:
    """Return each layer's maximum value at every interval boundary (``point``) of a key.

    Intervals are half-open, ``[start, stop)``. Each has a value in its own layer's column and null
    in the others. A layer's result is null where none of its intervals covers the point.
    """
    small_df, large_df = split_large_groups(intervals, [key_col], MAX_SPANS_IN_ROW)
    result = _overlay_in_row(small_df, key_col, layers)
    return (
        result
        if large_df is None
        else result.unionByName(_overlay_by_blocks(large_df, key_col, layers))
    )


def _overlay_in_row(
    intervals: DataFrame, key_col: str, layers: Sequence[str]
) -> DataFrame:
    point = F.col("point")
    covering = F.filter(
        "spans", lambda span: (span["start"] <= point) & (point < span["stop"])
    )
    return (
        intervals.groupBy(key_col)
        .agg(F.collect_list(F.struct("start", "stop", *layers)).alias("spans"))
        .withColumn("point", F.explode(F.array_union("spans.start", "spans.stop")))
        .withColumn("covering", covering)
        .select(
            key_col,
            "point",
            *(F.array_max(f"covering.{name}").alias(name) for name in layers),
        )
    )


def _overlay_by_blocks(
    intervals: DataFrame, key_col: str, layers: Sequence[str]
) -> DataFrame:
    """Compute the overlay in O(n log n) rows, for keys with many potentially overlapping intervals.

    Each key's distinct points are indexed, and each interval is covered by aligned blocks of
    1, 2, 4, ... positions. Only the maximum of each block is propagated to its positions.
    """
    points = (
        intervals.select(key_col, F.explode(F.array("start", "stop")).alias("point"))
        .distinct()
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy(key_col).orderBy("point")) - 1,
        )
    )
    for bound in ("start", "stop"):
        positions = points.withColumnsRenamed(
            {"point": bound, "position": f"{bound}_position"}
        )
        intervals = skew_join(intervals, positions, [key_col, bound])
    max_exprs = [F.max(name).alias(name) for name in layers]
    max_level = F.ceil(F.log2(F.col("stop_position") - F.col("start_position"))).cast(
        "int"
    )
    blocks = (
        intervals.withColumn("level", F.explode(F.sequence(F.lit(0), max_level)))
        .withColumn("width", F.expr("shiftleft(1, level)"))
        .withColumn("leftmost", F.expr("(start_position + width - 1) div width"))
        .withColumn("rightmost", F.expr("stop_position div width - 1"))
        .filter("leftmost <= rightmost")
        .withColumn("block", F.explode(F.array("leftmost", "rightmost")))
        .groupBy(key_col, "width", "block")
        .agg(*max_exprs)
    )
    block_positions = F.expr("sequence(block * width, (block + 1) * width - 1)").cast(
        "array<int>"
    )
    covered = (
        blocks.withColumn("position", F.explode(block_positions))
        .groupBy(key_col, "position")
        .agg(*max_exprs)
    )
    return points.join(covered, [key_col, "position"], "left").drop("position")
