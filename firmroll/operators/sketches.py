"""Approximate full-history aggregates using fixed-size sketches, without shuffling input rows."""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.text import normalize_text
from firmroll.operators.activities import normalize_activities
from firmroll.operators.keyed import union_all

# 2**14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
# Activities are hash-sharded across this many sketches so that no single task merges them all.
COUNTER_SHARDS = 32
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def yearly_summaries(activity_entries: DataFrame) -> DataFrame:
    """Count entries and build HLL sketches of organizations and activities per ``start_year``."""
    dated_entries = activity_entries.filter("effective_from IS NOT NULL")
    activity = F.when(F.col("folded") != "", F.col("folded"))
    return (
        dated_entries.withColumn("folded", normalize_text("description"))
        .groupBy(F.year("effective_from").alias("start_year"))
        .agg(
            F.count("*").alias("n_entries"),
            F.hll_sketch_agg("organization_id", REGISTER_BITS).alias("organizations"),
            F.hll_sketch_agg(activity, REGISTER_BITS).alias("activities"),
        )
    )


def estimate_yearly_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct counts per year and the cumulative count of distinct organizations."""
    # The unpartitioned window is safe because there is only one summary row per year.
    cumulative_sketch = F.hll_union_agg("organizations").over(
        Window.orderBy("start_year")
    )
    return summaries.select(
        "start_year",
        "n_entries",
        F.hll_sketch_estimate("organizations").alias("n_organizations"),
        F.hll_sketch_estimate("activities").alias("n_activities"),
        F.hll_sketch_estimate(cumulative_sketch).alias("n_organizations_to_date"),
    )


def estimate_range_counts(
    summaries: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Estimate counts for an inclusive range of years without rescanning the entries."""
    return summaries.filter(F.col("start_year").between(first_year, last_year)).agg(
        F.coalesce(F.sum("n_entries"), F.lit(0)).alias("n_entries"),
        F.hll_sketch_estimate(F.hll_union_agg("organizations")).alias(
            "n_organizations"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("activities")).alias("n_activities"),
    )


def estimate_frequent_activities(
    activity_entries: DataFrame, min_share: float
) -> DataFrame:
    """Return all activities in at least ``min_share`` of entries, and none below half that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of its input rows. It is
    sized for an error of ``min_share / 4``, and the cutoff is midway between the two bounds.
    """
    n_counters = math.ceil(3.5 / (min_share / 4))
    top_k = math.ceil(2 / min_share)
    shards = (
        normalize_activities(activity_entries)
        .groupBy(F.pmod(F.xxhash64("activity"), F.lit(COUNTER_SHARDS)))
        .agg(
            F.expr(f"approx_top_k(activity, {top_k}, {n_counters})").alias("top"),
            F.count("*").alias("n_rows"),
        )
    )
    return (
        shards.agg(
            F.flatten(F.collect_list("top")).alias("top"),
            F.sum("n_rows").alias("n_total"),
        )
        .select(F.inline("top").alias("activity", "n_entries"), "n_total")
        .filter(F.col("n_entries") >= 0.75 * min_share * F.col("n_total"))
    )


def estimate_lifetime_quantiles(
    histories: Mapping[str, DataFrame], export_date: date
) -> DataFrame:
    """Estimate lifetime quantiles in days for expired entries, grouped by kind and end year."""
    lifetimes = union_all(
        entries.filter(
            F.col("effective_to").between(F.col("effective_from"), export_date)
        ).select(
            F.lit(kind).alias("kind"),
            F.year("effective_to").alias("end_year"),
            (F.datediff("effective_to", "effective_from") + 1).alias("days"),
        )
        for kind, entries in histories.items()
    )
    quantiles = F.percentile_approx("days", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return lifetimes.groupBy("kind", "end_year").agg(
        F.count("*").alias("n_entries"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("days").alias("max_days"),
    )
