"""Reports and exports by business segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.functions.lists import distinct_non_empty
from firmroll.functions.text import normalize_search_fields
from firmroll.operators import segments
from firmroll.operators.dictionary import DEFAULT_COUNTRY
from firmroll.operators.profiles import ACTIVITY_SEPARATOR
from firmroll.operators.propagation import propagate_labels
from firmroll.operators.skew import ensure_min_parallelism
from firmroll.plans.common import Location, Stored, tag_current_companies
from firmroll.sources.exports import overwrite_export
from firmroll.sources.scratch import resolve_output_path


def segment_sizes(
    spark: SparkSession, folder: str, target: Location = None
) -> DataFrame:
    """Count the companies in each segment and how many of them have contact details."""
    return segments.sizes(Stored(spark, folder, target).cache())


def segment_geography(
    spark: SparkSession, folder: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Compute each segment's size and concentration by municipality, by district and overall."""
    return segments.compute_geographic_distribution(
        tag_current_companies(spark, folder, country)
    )


def segment_cooccurrence(
    spark: SparkSession, folder: str, target: Location = None
) -> DataFrame:
    """Compute segment co-occurrence to identify related industries or overlapping rules."""
    return segments.compute_cooccurrence(Stored(spark, folder, target).cache())


def sector_top_segments(
    spark: SparkSession, folder: str, country: str = DEFAULT_COUNTRY, count: int = 3
) -> DataFrame:
    """Return the most frequent segments in each official sector."""
    return segments.top_labels_by_sector(
        tag_current_companies(spark, folder, country), count
    )


def segment_contact_export(
    spark: SparkSession, folder: str, output: str | None = None, target: Location = None
) -> DataFrame:
    """Export companies with contact details, partitioned by segment.

    Writes plain Parquet to ``OUTPUT/contact_lists``, overwriting any previous export.
    """
    stored = Stored(spark, folder, target)
    cache = stored.cache()
    contacts = segments.contact_lists(stored.companies(), cache)
    # Cached labels are arbitrary text, so hash any that are unsafe as partition directory names.
    label = F.col("label")
    segment = F.when(label.rlike(r"\A[a-z0-9_]{1,100}\z"), label).otherwise(
        F.sha1(label)
    )
    with_segment = contacts.withColumn("segment", segment)
    exported = overwrite_export(
        with_segment, resolve_output_path(spark, output), "contact_lists", "segment"
    )
    return exported.drop("segment")


def segment_propagation(
    spark: SparkSession, folder: str, target: Location = None
) -> DataFrame:
    """Propagate a primary segment to each company from single-label seeds via shared activities."""
    stored = Stored(spark, folder, target)
    labels = distinct_non_empty("keywords")
    seeds = stored.cache().filter(F.size(labels) == 1)
    activities = normalize_search_fields(
        F.split("business_activity", ACTIVITY_SEPARATOR)
    )
    companies = ensure_min_parallelism(stored.companies()).join(seeds, "ico", "left")
    nodes = companies.select(
        F.col("ico").alias("node"),
        activities.alias("items"),
        F.get(labels, 0).alias("label"),
    )
    return propagate_labels(nodes).selectExpr(
        "node AS ico", "label", "step AS round_no"
    )
