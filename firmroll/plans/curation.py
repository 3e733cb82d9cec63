"""Reports for maintaining the term dictionaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.operators import curation, tagging
from firmroll.operators.dictionary import DEFAULT_COUNTRY, Dictionary
from firmroll.operators.set_cover import greedy_cover
from firmroll.operators.skew import ensure_min_parallelism
from firmroll.plans.common import Location, Stored
from firmroll.sources.dictionaries import load_dictionary
from firmroll.sources.tables import read_table


def keyword_drift(
    spark: SparkSession,
    folder: str,
    country: str = DEFAULT_COUNTRY,
    target: Location = None,
) -> DataFrame:
    """Measure per-segment drift between cached labels and those from the current dictionary."""
    stored = Stored(spark, folder, target)
    dictionary = load_dictionary(spark, folder, country)
    return curation.compute_label_drift(
        stored.search_texts(), stored.cache(), dictionary
    )


def dictionary_change_impact(
    spark: SparkSession,
    folder: str,
    country: str = DEFAULT_COUNTRY,
    draft: str = "sk_next",
    target: Location = None,
) -> DataFrame:
    """Return the companies whose labels would change under a draft dictionary."""
    old, new = (load_dictionary(spark, folder, name) for name in (country, draft))
    return curation.compute_change_impact(
        Stored(spark, folder, target).search_texts(), old, new
    )


def dictionary_coverage(
    spark: SparkSession,
    folder: str,
    country: str = DEFAULT_COUNTRY,
    target: Location = None,
) -> DataFrame:
    """Compute the share of labelled companies per sector to show where terms are missing."""
    texts = tagging.build_search_text(
        ensure_min_parallelism(Stored(spark, folder, target).companies())
    )
    return curation.coverage(texts, load_dictionary(spark, folder, country))


def term_usage(
    spark: SparkSession,
    folder: str,
    country: str = DEFAULT_COUNTRY,
    target: Location = None,
) -> DataFrame:
    """Report which terms are unused, match only inside words, or determine a label."""
    stored = Stored(spark, folder, target)
    return curation.compute_term_usage(
        stored.search_texts(), load_dictionary(spark, folder, country)
    )


def term_candidates(
    spark: SparkSession,
    folder: str,
    country: str = DEFAULT_COUNTRY,
    count: int = 20,
    target: Location = None,
) -> DataFrame:
    """Suggest terms that are characteristic of each segment but not covered by the dictionary."""
    dictionary = load_dictionary(spark, folder, country)
    return curation.suggest_terms(
        Stored(spark, folder, target).search_texts(), dictionary, count
    )


def unmatched_activities(
    spark: SparkSession, folder: str, country: str = DEFAULT_COUNTRY, count: int = 100
) -> DataFrame:
    """Return the most common current activities that match no dictionary term."""
    entries = ensure_min_parallelism(read_table(spark, folder, "activity_entries"))
    return curation.find_unmatched_activities(
        entries, load_dictionary(spark, folder, country), count
    )


def core_terms(
    spark: SparkSession,
    folder: str,
    country: str = DEFAULT_COUNTRY,
    count: int = 20,
    target: Location = None,
) -> DataFrame:
    """Select the terms that cover the most companies, using greedy set cover."""
    dictionary = load_dictionary(spark, folder, country)
    matches = dictionary.find(
        Stored(spark, folder, target).search_texts(), "search_text"
    )
    return greedy_cover(matches, "found", count).withColumnRenamed("item", "term")


def large_dictionary_keywords(
    spark: SparkSession, folder: str, target: Location = None
) -> DataFrame:
    """Tag companies with activity codes using a dictionary built from the register's vocabulary."""
    organizations = read_table(spark, folder, "organizations")
    entries = ensure_min_parallelism(read_table(spark, folder, "activity_entries"))
    dictionary = Dictionary.of(curation.derive_terms(organizations, entries))
    scored = tagging.count_rule_hits(
        Stored(spark, folder, target).search_texts(), dictionary
    )
    ranked = scored.withColumn(
        "ranked", tagging.rank_scores(tagging.filter_by_min_hits("scores"))
    )
    return ranked.select(
        "ico",
        tagging.top_labels(F.col("ranked")).alias("keywords"),
        F.coalesce(F.get("ranked.hits", 0), F.lit(0)).alias("top_hits"),
    )
