"""Bloom filter pruning: look up keys in a large table without shuffling the whole table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bloom filter size in 64-bit words.
FILTER_WORDS = 1 << 19


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``keys`` (null-safe) and definite non-matches.

    Possible matches still need an exact join. Only the Bloom filter is broadcast, which has at most
    ``FILTER_WORDS`` rows. Tens of millions of keys saturate it and raise the false positive rate.
    """
    key_hash = F.xxhash64(*key)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    mask = F.lit(0)
    for shift in (40, 46, 52):
        bit_index = F.shiftright(key_hash, shift).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    cast_keys = keys.select(
        *(F.col(name).try_cast(rows.schema[name].dataType) for name in key)
    )
    bloom = cast_keys.groupBy(word_index.alias("_place")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (F.col("_place") == word_index) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    bloom = F.broadcast(bloom)
    return rows.join(bloom, might_contain, "left_semi"), rows.join(
        bloom, might_contain, "left_anti"
    )


def bloom_anti_join(rows: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Anti join ``rows`` to ``keys``, shuffling only Bloom filter matches. Scans ``rows`` twice."""
    candidates, unmatched = split_by_bloom_filter(rows, keys, key)
    return unmatched.unionByName(candidates.join(keys, list(key), "left_anti"))
