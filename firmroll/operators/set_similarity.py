"""Set similarity join: find pairs of sets whose Jaccard similarity meets a threshold.

Candidates are generated with MinHash LSH banding (Broder, 1997) and then verified exactly, so there
are no false positives. Identical sets are always found. The false negative rate is ``MISS_RATE``
for pairs exactly at the threshold, and much lower for more similar pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.operators.skew import (
    repartition_for_fan_out,
    skew_join,
    split_large_groups,
)
from firmroll.session import max_group_rows
from firmroll.sources.scratch import materialize

MISS_RATE = 0.002
# Per-band collision probability for a pair at the threshold. Lower means fewer false candidates.
BAND_AGREEMENT = 0.2
# Buckets with more sets than this are split further before candidate pairs are generated.
MAX_BUCKET_SETS = 32
# Ids with identical sets are paired in tiles of roughly this size.
TILE_SIZE = 500

_PAIR = ("id_a", "id_b", "n_shared", "similarity")


def find_similar_sets(items: DataFrame, threshold: float) -> DataFrame:
    """Find similar pairs among rows with an ``id`` and an array of distinct ``tokens``.

    Returns ``id_a``, ``id_b``, ``n_shared`` and ``similarity``, with ``id_a < id_b``. Identical
    token sets are deduplicated for the search and expanded back to id pairs at the end.
    """
    sorted_items = items.select("id", F.sort_array("tokens").alias("tokens"))
    members = materialize(
        sorted_items.withColumn("set_id", F.unhex(F.md5(F.to_json("tokens"))))
    )
    grouped = members.filter(F.size("tokens") > 0).groupBy("set_id", "tokens")
    sets = materialize(grouped.agg(F.count("*").alias("n_copies")))
    pairs = generate_candidate_pairs(sets, threshold).unionByName(
        sets.filter("n_copies > 1").selectExpr(
            "set_id AS set_id_a", "set_id AS set_id_b"
        )
    )
    for side in "ab":
        pairs = skew_join(pairs, _add_column_suffix(sets, side), [f"set_id_{side}"])
    overlaps = pairs.withColumns(
        {
            "n_shared": F.size(F.array_intersect("tokens_a", "tokens_b")).cast(
                "bigint"
            ),
            "size_a": F.size("tokens_a"),
            "size_b": F.size("tokens_b"),
        }
    )
    return _expand_to_id_pairs(
        _filter_by_similarity(overlaps, threshold), members, sets
    )


def find_similar_groups(
    members: DataFrame, threshold: float, min_tokens: int
) -> DataFrame:
    """Run ``find_similar_sets`` on distinct ``(id, token)`` rows, for ids with enough tokens.

    Ids with too many tokens to collect into an array use an exact token-level join instead,
    against the few ids that are large enough to meet the threshold.
    """
    max_group_size = max(max_group_rows(members.sparkSession), min_tokens)
    small_groups, large_groups = split_large_groups(members, ["id"], max_group_size)
    token_sets = small_groups.groupBy("id").agg(F.collect_list("token").alias("tokens"))
    pairs = find_similar_sets(
        token_sets.filter(F.size("tokens") >= min_tokens), threshold
    )
    if large_groups is None:
        return pairs
    sizes = members.groupBy("id").agg(F.count("*").alias("size"))
    meets_min_size = F.col("size") >= max(int(threshold * max_group_size), min_tokens)
    rows = materialize(skew_join(members, sizes.filter(meets_min_size), ["id"]))
    overlaps = (
        _add_column_suffix(rows, "a", "token")
        .join(_add_column_suffix(rows, "b", "token"), "token")
        .filter(
            (F.col("id_a") < F.col("id_b"))
            & (F.greatest("size_a", "size_b") > max_group_size)
        )
        .groupBy("id_a", "id_b", "size_a", "size_b")
        .agg(F.count("*").alias("n_shared"))
    )
    return pairs.unionByName(_filter_by_similarity(overlaps, threshold).select(*_PAIR))


def _add_column_suffix(rows: DataFrame, suffix: str, *join_keys: str) -> DataFrame:
    return rows.toDF(
        *(name if name in join_keys else f"{name}_{suffix}" for name in rows.columns)
    )


def _filter_by_similarity(pairs: DataFrame, threshold: float) -> DataFrame:
    similarity = F.expr("n_shared / (size_a + size_b - n_shared)")
    return pairs.withColumn("similarity", similarity).filter(
        F.col("similarity") >= threshold
    )


def _lsh_buckets(token_hashes: Column, threshold: float) -> Column:
    """Return one hash per band of a set's MinHash signature. The set must be non-empty."""
    capped_threshold = min(threshold, 0.95)
    band_width = max(1, int(math.log(BAND_AGREEMENT, capped_threshold)))
    n_bands = math.ceil(math.log(MISS_RATE, 1 - capped_threshold**band_width))
    multipliers = (
        np.random.default_rng(0).integers(0, 2**63, (n_bands, band_width), np.uint64)
        * 2
        + 1
    )

    @F.arrow_udf("array<bigint>")
    def hash_bands(sets: pa.Array) -> pa.Array:
        hashes = sets.flatten().to_numpy().view(np.uint64)
        starts = sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py()
        bucket_keys = np.zeros((n_bands, len(sets)), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            bucket_keys[band] += np.minimum.reduceat(hashes * multiplier, starts)
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * n_bands
        return pa.ListArray.from_arrays(offsets, bucket_keys.T.ravel().view(np.int64))

    return hash_bands(token_hashes)


def generate_candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return distinct candidate pairs of sets from shared LSH buckets, excluding self-pairs."""

    def self_join(rows: DataFrame, *key: str) -> DataFrame:
        joined = _add_column_suffix(rows, "a", *key).join(
            _add_column_suffix(rows, "b", *key), list(key)
        )
        return joined.filter("set_id_a < set_id_b").select("set_id_a", "set_id_b")

    bucket = F.explode(
        _lsh_buckets(F.transform("tokens", lambda token: F.xxhash64(token)), threshold)
    )
    buckets = materialize(sets.select("set_id", bucket.alias("bucket")))
    small_buckets, large_buckets = split_large_groups(
        buckets, ["bucket"], MAX_BUCKET_SETS
    )
    pairs = self_join(small_buckets, "bucket")
    if large_buckets is not None:
        prefix_tokens = _select_prefix_tokens(
            sets.join(large_buckets, "set_id", "left_semi"), threshold
        )
        sub_buckets = materialize(large_buckets.join(prefix_tokens, "set_id"))
        pairs = pairs.unionByName(self_join(sub_buckets, "bucket", "token"))
    return pairs.distinct()


def _select_prefix_tokens(sets: DataFrame, threshold: float) -> DataFrame:
    """Select enough of each set's rarest tokens that any two similar sets must share one.

    Frequent tokens, such as a legal form, cause oversized buckets. Prefix filtering splits them by
    also requiring a shared rare token, with no loss of recall (Chaudhuri, Ganti and Kaushik, 2006).
    """
    tokens = sets.selectExpr(
        "set_id", "size(tokens) AS size", "explode(tokens) AS token"
    )
    frequency_window = Window.partitionBy("set_id").orderBy("count", "token")
    min_overlap = F.ceil(F.col("size") * threshold - 1e-9)
    return (
        skew_join(tokens, tokens.groupBy("token").count(), ["token"])
        .withColumn("position", F.row_number().over(frequency_window))
        .filter(F.col("position") <= F.col("size") - min_overlap + 1)
        .select("set_id", "token")
    )


def _expand_to_id_pairs(
    set_pairs: DataFrame, members: DataFrame, sets: DataFrame
) -> DataFrame:
    """Expand set pairs to id pairs. Heavily duplicated sets are salted into tiles to avoid skew."""

    def max_tile_index(count_col: str) -> Column:
        return F.floor(F.col(count_col) / TILE_SIZE)

    tiled = skew_join(
        members.select("id", "set_id"), sets.drop("tokens"), ["set_id"]
    ).select(
        "id",
        "set_id",
        F.pmod(F.xxhash64("id"), max_tile_index("n_copies") + 1).alias("tile"),
    )
    pairs = set_pairs.drop("tokens_a", "tokens_b")
    for side in "ab":
        tiles = F.sequence(F.lit(0).cast("bigint"), max_tile_index(f"n_copies_{side}"))
        pairs = pairs.withColumn(f"tile_{side}", F.explode(tiles))
    pairs = repartition_for_fan_out(pairs)
    for side in "ab":
        pairs = pairs.join(
            _add_column_suffix(tiled, side), [f"set_id_{side}", f"tile_{side}"]
        )
    ordered_ids = {"id_a": F.least("id_a", "id_b"), "id_b": F.greatest("id_a", "id_b")}
    return (
        pairs.filter("set_id_a != set_id_b OR id_a < id_b")
        .withColumns(ordered_ids)
        .select(*_PAIR)
    )
