"""Build predicates that partition a database table evenly for parallel JDBC reads.

Tables are range-partitioned on the quantiles of a key, so each task can use an index range scan.
Only when a quantile falls well inside the rows of a single skewed integer key are those rows split
by a hash of other columns. Quantile queries are pushed down to the database as standard SQL.

Every possible row matches exactly one predicate. Stale counts can cause skew but not wrong results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

# Runs a query and returns its small result set.
FetchFn = Callable[[str], Sequence[Sequence]]

HISTOGRAM_BINS = 32
# How far a split point may precede its quantile, as a fraction of the target partition size.
TOLERANCE = 0.25
# Number of keys, starting at the quantile, to consider for a split point in a text column.
CUT_CANDIDATES = 16
# Multiplicative hash: a prime modulus and a golden-ratio multiplier spread values of any stride.
_HASH_MODULUS, _HASH_MULTIPLIER = 10_007, 6_185


@dataclass(frozen=True)
class SplitKey:
    """An indexed integer partition ``column``, and numeric expressions that vary ``within`` a key."""

    column: str
    within: Sequence[str] = ()


class _Bin(NamedTuple):
    n_rows: int
    lowest: int | None
    highest: int | None


class _SplitPoint(NamedTuple):
    """A partition's inclusive lower bound, ordered by key (nulls first) and then by hash."""

    key: int | None
    hash: int = 0


def build_range_predicates(
    fetch: FetchFn,
    table: str,
    key: SplitKey,
    n_partitions: int,
    condition: str = "1 = 1",
) -> list[str]:
    """Return up to ``n_partitions`` predicates that balance the rows matching ``condition``."""
    column = key.column
    table_expr = f"{table} WHERE {condition}"
    ((n_rows, *key_stats),) = fetch(
        f"SELECT COUNT(*), COUNT({column}), MIN({column}), MAX({column}) FROM {table_expr}"
    )
    initial_bins = [_Bin(n_rows - key_stats[0], None, None), _Bin(*key_stats)]

    @cache
    def fetch_histogram(min_key: int, max_key: int) -> list[_Bin]:
        width = (max_key - min_key) // HISTOGRAM_BINS + 1
        binned_query = (
            f"SELECT {column}, {column} - MOD({column}, {width}) AS bin "
            f"FROM {table_expr} AND {column} BETWEEN {min_key} AND {max_key}"
        )
        stats_query = f"SELECT COUNT(*), MIN({column}), MAX({column}) FROM ({binned_query}) AS binned"
        return [_Bin(*row) for row in fetch(f"{stats_query} GROUP BY bin ORDER BY 2")]

    def find_split(rank: int, bins: list[_Bin]) -> _SplitPoint:
        for key_bin in bins:
            if rank >= key_bin.n_rows:
                rank -= key_bin.n_rows
            elif rank <= TOLERANCE * n_rows / n_partitions:
                return _SplitPoint(key_bin.lowest)
            elif key_bin.lowest != key_bin.highest:
                return find_split(
                    rank, fetch_histogram(key_bin.lowest, key_bin.highest)
                )
            else:
                return _SplitPoint(
                    key_bin.lowest,
                    rank * _HASH_MODULUS // key_bin.n_rows if key.within else 0,
                )
        # The table is empty, or rows were deleted after the count.
        return _SplitPoint(None)

    splits = {
        find_split(i * n_rows // n_partitions, initial_bins)
        for i in range(1, n_partitions)
    } - {_SplitPoint(None)}
    sorted_splits = sorted(
        splits, key=lambda split: (split.key is not None, split.key or 0, split.hash)
    )
    return [
        _build_bounds_predicate(key, low, high)
        for low, high in pairwise([_SplitPoint(None), *sorted_splits, None])
    ]


def build_text_predicates(
    fetch: FetchFn, table: str, column: str, n_partitions: int, condition: str = "1 = 1"
) -> list[str]:
    """Return range predicates for an indexed, near-unique text ``column``, such as company numbers.

    Each split point is an existing key, one partition further along the index than the previous
    one. Split points therefore follow the database's collation and take one index pass to find.
    """
    table_expr = f"{table} WHERE {condition} AND {column} IS NOT NULL"
    ((n_rows,),) = fetch(f"SELECT COUNT(*) FROM {table_expr}")
    splits, n_scanned = [], 0
    for i in range(1, n_partitions):
        remaining_expr = (
            f"{table_expr} AND {column} > {splits[-1]}" if splits else table_expr
        )
        offset = max(i * n_rows // n_partitions - n_scanned, 0)
        candidates = fetch(
            f"SELECT {column} FROM {remaining_expr} ORDER BY {column} "
            f"OFFSET {offset} ROWS FETCH FIRST {CUT_CANDIDATES} ROWS ONLY"
        )
        for n_read, (key,) in enumerate(candidates, offset + 1):
            # Split points are inlined as SQL literals, so they must not need escaping in any dialect.
            if key.isascii() and key.isalnum():
                splits.append(f"'{key}'")
                n_scanned += n_read
                break
    if not splits:
        return ["1 = 1"]
    inner_predicates = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(splits)
    ]
    return [
        f"({column} IS NULL OR {column} < {splits[0]})",
        *inner_predicates,
        f"{column} >= {splits[-1]}",
    ]


def _build_bounds_predicate(
    key: SplitKey, low: _SplitPoint, high: _SplitPoint | None
) -> str:
    column = key.column
    hash_expr = _build_hash_expr(key.within)
    bounds = []
    if low.key is not None:
        bounds.append(f"{column} >= {low.key}")
    if low.hash:
        above_low_key = (
            f"{column} IS NOT NULL" if low.key is None else f"{column} > {low.key}"
        )
        bounds.append(f"({above_low_key} OR {hash_expr} >= {low.hash})")
    if high and high.key is None:
        bounds.append(f"{column} IS NULL AND {hash_expr} < {high.hash}")
    elif high:
        upper_bound = f"{column} < {high.key}"
        if high.hash:
            upper_bound = f"{column} <= {high.key} AND ({upper_bound} OR {hash_expr} < {high.hash})"
        bounds.append(
            f"({column} IS NULL OR {upper_bound})" if low.key is None else upper_bound
        )
    return " AND ".join(bounds) or "1 = 1"


def _build_hash_expr(exprs: Sequence[str]) -> str:
    hash_expr = "0"
    for expr in exprs:
        term = f"ABS(MOD(COALESCE({expr}, 0), {_HASH_MODULUS}))"
        hash_expr = f"MOD(({hash_expr} + {term}) * {_HASH_MULTIPLIER}, {_HASH_MODULUS})"
    return hash_expr
