"""Skew-tolerant running aggregates over ordered groups.

A window function processes all rows of a key in one task, which is cheapest for typical keys. Hot
keys are range-partitioned instead: each range runs its own window, and the result is combined with
the aggregate of the preceding ranges.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.operators.skew import skew_join, split_large_groups
from firmroll.session import max_group_rows
from firmroll.sources.scratch import materialize

# Called as aggregator(rows, key, order, **measures). Adds one column per measure, aggregated over
# the key's preceding rows and null on the first row. ``order`` must be a total ordering.
PrecedingAggregator = Callable[..., DataFrame]


@dataclass(frozen=True)
class Measure:
    """An aggregate whose partial results can be re-aggregated or combined pairwise."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def highest(value: Column) -> Measure:
    """Return a max measure. For a struct led by the sort columns, this gives the last value."""
    return Measure(value, F.max, F.greatest)


def row_count() -> Measure:
    """Return a measure that counts rows, yielding null if there are none."""
    return Measure(F.lit(1), F.sum, lambda a, b: F.coalesce(a + b, a, b))


def in_order(
    rows: DataFrame,
    key: Sequence[str],
    transform: Callable[[DataFrame, PrecedingAggregator], DataFrame],
) -> DataFrame:
    """Apply ``transform`` with a range-based aggregator for hot keys and a window for the rest."""
    small_df, large_df = split_large_groups(
        rows, key, max_group_rows(rows.sparkSession)
    )
    result = transform(small_df, _aggregate_preceding_by_window)
    return (
        result
        if large_df is None
        else result.unionByName(transform(large_df, _aggregate_preceding_by_ranges))
    )


def add_global_position(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a 0-based global row index as ``position``. ``order`` must be a total ordering."""
    indexed = _aggregate_preceding_by_ranges(rows, [], order, position=row_count())
    return indexed.fillna(0, ["position"])


def _aggregate_preceding_by_window(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    window = (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            name: measure.aggregate(measure.value).over(window)
            for name, measure in measures.items()
        }
    )


def _aggregate_preceding_by_ranges(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both consumers the same partitioning.
    partitioned = rows.repartitionByRange(*key, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    range_key = [*key, "_range"]
    range_totals = partitioned.groupBy(*range_key).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    prefix_measures = {
        f"_carried_{name}": replace(m, value=F.col(name))
        for name, m in measures.items()
    }
    prefix_totals = _aggregate_preceding_by_window(
        range_totals, key, ["_range"], **prefix_measures
    ).drop(*measures)
    partial_results = _aggregate_preceding_by_window(
        skew_join(partitioned, prefix_totals, range_key), range_key, order, **measures
    )
    combined_cols = {
        name: measure.combine(F.col(name), F.col(f"_carried_{name}"))
        for name, measure in measures.items()
    }
    return partial_results.withColumns(combined_cols).drop("_range", *prefix_measures)
