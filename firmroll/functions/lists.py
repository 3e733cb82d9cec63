"""Helpers for cleaning string arrays. Order is preserved because labels are ranked best first."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmroll.functions.text import slugify_label, trim_white_space


def array_or_empty(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def distinct_non_empty(values: Column | str) -> Column:
    """Drop nulls, empty strings and duplicates, keeping first occurrences. Never returns null."""
    return F.array_except(array_or_empty(values), F.array(F.lit(""), F.lit(None)))


def clean_strings(values: Column | str) -> Column:
    """Trim each element, then drop blanks and duplicates, keeping first occurrences."""
    return distinct_non_empty(F.transform(values, trim_white_space))


def slugify_labels(values: Column | str) -> Column:
    """Slugify manually entered labels to match the dictionary, dropping blanks and duplicates."""
    return distinct_non_empty(F.transform(values, slugify_label))
