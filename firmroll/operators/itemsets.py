"""Subset generation and frequent itemset mining."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.operators.keyed import union_all
from firmroll.operators.skew import skew_join
from firmroll.sources.scratch import materialize


def init_subsets(df: DataFrame, items_col: str) -> DataFrame:
    """Add an empty ``subset`` to each row as the starting point for ``extend_subsets``."""
    return df.withColumns(
        {"subset": F.slice(items_col, 1, 0), "_later": F.sort_array(items_col)}
    )


def extend_subsets(subsets: DataFrame) -> DataFrame:
    """Extend each subset by one item, emitting a row for every item that sorts after its last."""
    updated_cols = {
        "subset": F.array_append("subset", F.col("_item")),
        "_later": F.slice("_later", F.col("_at") + 2, F.size("_later")),
    }
    exploded = subsets.select("*", F.posexplode("_later").alias("_at", "_item"))
    return exploded.withColumns(updated_cols).drop("_at", "_item")


def subset_extension_count() -> Column:
    """Return the number of rows ``extend_subsets`` would produce for each input row."""
    return F.size("_later").cast("long")


def generate_subsets_by_size(
    df: DataFrame, items_col: str, max_size: int
) -> list[DataFrame]:
    """Return a DataFrame for each size from 1 to ``max_size``, with one row per sorted ``subset``.

    ``items_col`` must hold a short array of distinct items.
    """
    level, levels = init_subsets(df, items_col), []
    for _ in range(max_size):
        level = extend_subsets(level)
        levels.append(level.drop("_later"))
    return levels


def find_frequent_itemsets(
    memberships: DataFrame,
    owner_col: str,
    item_col: str,
    min_owners: int,
    max_size: int,
) -> DataFrame:
    """Find the itemsets of 2 to ``max_size`` items shared by at least ``min_owners`` owners.

    ``memberships`` holds distinct (owner, item) pairs. The result has each itemset as ``subset``
    and its support count as ``n_owners``.

    As in Apriori (Agrawal and Srikant, 1994), only frequent itemsets are extended, one item at a
    time. Infrequent items are pruned before baskets are collected, which bounds basket size by the
    number of frequent items. Identical baskets are processed once.
    """
    frequent_items = (
        memberships.groupBy(item_col).count().filter(F.col("count") >= min_owners)
    )
    baskets = (
        skew_join(memberships, frequent_items, [item_col], "left_semi")
        .groupBy(owner_col)
        .agg(F.sort_array(F.collect_list(item_col)).alias("basket"))
        .filter(F.size("basket") > 1)
        .groupBy("basket")
        .count()
    )
    candidates = extend_subsets(
        init_subsets(materialize(baskets), "basket").drop("basket")
    )
    frequent_itemsets = []
    for _ in range(2, max_size + 1):
        candidates = extend_subsets(candidates)
        support_counts = candidates.groupBy("subset").agg(
            F.sum("count").alias("n_owners")
        )
        frequent_itemsets.append(
            materialize(support_counts.filter(F.col("n_owners") >= min_owners))
        )
        candidates = skew_join(
            candidates, frequent_itemsets[-1], ["subset"], "left_semi"
        )
    return union_all(frequent_itemsets)
