"""Join and partitioning helpers for handling data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.sources.scratch import materialize

# Maximum number of hot keys to broadcast. Larger key sets are materialized and joined as a table.
MAX_BROADCAST_KEYS = 10_000


def skew_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``table`` with few rows per key.

    Adaptive query execution (AQE) broadcasts a small side and otherwise splits skewed partitions,
    but only if both sides come directly from a shuffle. A side just aggregated by the join key
    does not, so a hot key would end up in one task. Adding the key's hash to the join keys forces
    a separate shuffle on each side. Join key types must match on both sides.
    """
    hashed_sides = [side.withColumn("_route", F.hash(*key)) for side in (rows, table)]
    return hashed_sides[0].join(hashed_sides[1], [*key, "_route"], how).drop("_route")


def split_large_groups(
    rows: DataFrame, key: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups of at most ``max_rows`` and larger groups (None if there are none).

    Costs one pass with partial aggregation over the key columns, which must not be null.
    """
    hot_keys = find_hot_keys(rows, key, max_rows)
    if hot_keys is None:
        return rows, None
    return rows.join(hot_keys, list(key), "left_anti"), rows.join(
        hot_keys, list(key), "left_semi"
    )


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return keys with over ``max_rows`` rows, broadcast or materialized, or None if none exist."""
    hot_keys = rows.groupBy(*key).count().filter(F.col("count") > max_rows).select(*key)
    collected_keys = hot_keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if len(collected_keys) == 0:
        return None
    if len(collected_keys) <= MAX_BROADCAST_KEYS:
        return F.broadcast(rows.sparkSession.createDataFrame(collected_keys))
    return materialize(hot_keys)


def compute_partition_count(rows: DataFrame, rows_per_task: int) -> int:
    """Return a partition count for up to about ``rows_per_task`` rows each, at least one per core."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        -(-rows.count() // rows_per_task),
    )


def repartition_for_fan_out(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out, either round-robin or by key.

    AQE sizes a stage by its input, so it would otherwise allocate too few tasks.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def ensure_min_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer partitions than cores.

    Intended for scans followed by expensive text processing. Large tables are returned unchanged.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if scan.rdd.getNumPartitions() < parallelism
        else scan
    )
