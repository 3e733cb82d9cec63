"""Filtering, ranking, deduplication and upserts by key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.operators.sifting import split_by_bloom_filter


def all_non_empty(*columns: str) -> Column:
    """Return true if no column is null or ''. Whitespace counts as non-empty."""
    return reduce(
        lambda a, b: a & b, (F.coalesce(name, F.lit("")) != "" for name in columns)
    )


def filter_required_fields(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the given columns is null or ''."""
    for name in columns:
        df = df.filter(F.col(name) != "")
    return df


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based rank in ``rank_col``.

    Spark limits each key to ``n`` rows per task before the shuffle, so hot keys do not cause skew.
    ``order`` must be a total ordering for the result to be deterministic across task retries.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, with all its columns."""
    return top_n_per_key(df, key_cols, order, 1, "_rank").drop("_rank")


def deduplicate_keep_last(
    df: DataFrame, key_cols: Sequence[str], sequence_col: str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``sequence_col``."""
    return first_per_key(df, key_cols, [F.desc(sequence_col)])


def upsert(target: DataFrame, updates: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Upsert whole rows into ``target`` from ``updates``, which must have one row per key."""
    return union_all([updates, target.join(updates, list(key_cols), "left_anti")])


def replace_groups(target: DataFrame, updates: DataFrame, key_col: str) -> DataFrame:
    """For each key in ``updates``, including null, replace all ``target`` rows with the new ones."""
    updated_keys = updates.select(F.col(key_col).alias("_key")).distinct()
    candidates, unmatched = split_by_bloom_filter(target, updates, [key_col])
    false_positives = candidates.join(
        updated_keys, F.col(key_col).eqNullSafe(F.col("_key")), "left_anti"
    )
    return unmatched.unionByName(false_positives).unionByName(updates)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
