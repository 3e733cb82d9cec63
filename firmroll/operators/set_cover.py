"""Greedy maximum coverage."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.sources.scratch import Scratch

# Candidate items per pass. Rows are grouped by membership bitmask, giving at most 2**16 counts.
SHORTLIST_SIZE = 16


def greedy_cover(rows: DataFrame, items_col: str, max_picks: int) -> DataFrame:
    """Repeatedly pick the item that covers the most uncovered rows, up to ``max_picks`` times.

    ``items_col`` holds a sorted array of distinct strings. Ties go to the item that sorts first.
    The result has ``pick_no``, ``item``, the number of newly covered rows as ``n_new`` and its
    cumulative sum as ``n_covered``.

    To avoid one scan per pick, each pass counts the overlaps among a shortlist of top items and
    makes as many picks as those counts allow. Marginal gains never increase, so a pick is exact as
    long as it outranks the best item outside the shortlist.
    """
    picks: dict[str, int] = {}
    with Scratch(rows.sparkSession) as scratch:
        itemsets = scratch.materialize(
            rows.groupBy(F.col(items_col).alias("items")).count()
        )
        while len(picks) < max_picks:
            picked_items = F.lit(list(picks)).cast("array<string>")
            next_picks = _next_greedy_picks(
                itemsets.filter(~F.arrays_overlap("items", picked_items))
            )
            if not next_picks:
                break
            picks.update(next_picks[: max_picks - len(picks)])
    gains = np.array(list(picks.values()), np.int64)
    result = {
        "pick_no": pa.array(range(1, len(picks) + 1), pa.int32()),
        "item": pa.array(picks.keys(), pa.string()),
        "n_new": gains,
        "n_covered": gains.cumsum(),
    }
    return rows.sparkSession.createDataFrame(pa.table(result))


def _next_greedy_picks(itemsets: DataFrame) -> list[tuple[str, int]]:
    """Return the next (item, gain) picks for uncovered sets; at least one if any item remains."""
    top_items = (
        itemsets.select(F.explode("items").alias("item"), "count")
        .groupBy("item")
        .agg(F.sum("count").alias("gain"))
        .orderBy(F.desc("gain"), "item")
        .take(SHORTLIST_SIZE + 1)
    )
    if not top_items:
        return []
    shortlist = sorted(row.item for row in top_items[:SHORTLIST_SIZE])
    cutoff = (
        (-top_items[-1].gain, top_items[-1].item)
        if len(top_items) > SHORTLIST_SIZE
        else (0, "")
    )
    bits = (
        F.array_contains("items", item).cast("int") * 2**bit
        for bit, item in enumerate(shortlist)
    )
    bitmask_counts = (
        itemsets.groupBy(sum(bits).alias("bits"))
        .agg(F.sum("count").alias("rows"))
        .toArrow()
    )
    membership = (
        bitmask_counts["bits"].to_numpy()[:, None] >> np.arange(len(shortlist))
    ) & 1
    uncovered_counts = bitmask_counts["rows"].to_numpy()
    picks = []
    while True:
        gains = uncovered_counts @ membership
        best_idx = int(gains.argmax())
        if (-gains[best_idx], shortlist[best_idx]) >= cutoff:
            return picks
        picks.append((shortlist[best_idx], int(gains[best_idx])))
        uncovered_counts = uncovered_counts * (1 - membership[:, best_idx])
