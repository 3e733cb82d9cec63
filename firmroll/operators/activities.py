"""Normalize registered activities so that spelling variants count as the same activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.functions.text import normalize_text
from firmroll.operators.keyed import filter_required_fields
from firmroll.operators.profiles import filter_current_entries
from firmroll.operators.skew import skew_join
from firmroll.sources.scratch import materialize

# An activity is boilerplate if its organization count exceeds both of these thresholds.
BOILERPLATE_ORGANIZATIONS = 10
BOILERPLATE_PERCENT = 1


def normalize_activities(entries: DataFrame) -> DataFrame:
    """Add the normalized description as ``activity``, dropping rows where it is null or empty."""
    return filter_required_fields(
        entries.withColumn("activity", normalize_text("description")), "activity"
    )


def get_current_activities(entries: DataFrame) -> DataFrame:
    """Return the distinct (organization, activity) pairs among current entries."""
    current = normalize_activities(filter_current_entries(entries))
    return current.select("organization_id", "activity").distinct()


def drop_boilerplate(activities: DataFrame) -> DataFrame:
    """Drop activities that are too common to distinguish between organizations."""
    n_organizations = activities.agg(F.count_distinct("organization_id")).scalar()
    frequency = F.col("count")
    boilerplate = materialize(
        activities.groupBy("activity")
        .count()
        .filter(frequency > BOILERPLATE_ORGANIZATIONS)
        .filter(frequency * 100 > n_organizations * BOILERPLATE_PERCENT)
    )
    return skew_join(activities, boilerplate, ["activity"], "left_anti")
