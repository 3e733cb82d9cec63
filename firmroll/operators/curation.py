"""Reports and term suggestions for dictionary maintainers.

``texts`` is a DataFrame of companies with ``ico`` and ``search_text`` columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.functions.lists import distinct_non_empty
from firmroll.functions.text import words
from firmroll.operators import tagging
from firmroll.operators.activities import normalize_activities
from firmroll.operators.dictionary import Dictionary
from firmroll.operators.keyed import first_per_key, top_n_per_key
from firmroll.operators.profiles import filter_current_entries
from firmroll.operators.skew import skew_join, split_large_groups
from firmroll.sources.scratch import materialize

# Minimum length (in code points) and minimum companies per segment for a suggested term.
# The damping is added to the score's denominator so that rare words do not score highest.
MIN_CANDIDATE_LENGTH = 4
MIN_CANDIDATE_COMPANIES = 3
CANDIDATE_DAMPING = 10

# Minimum length (in code points) and organizations per derived term, and minimum hits per rule.
MIN_DERIVED_LENGTH = 5
MIN_DERIVED_ORGANIZATIONS = 2
DERIVED_MIN_HITS = 2

# Maximum number of entries per organization to aggregate into a single row.
MAX_GATHERED_ENTRIES = 10_000


def _with_labels(texts: DataFrame, dictionary: Dictionary, name: str) -> DataFrame:
    scored = tagging.count_rule_hits(texts, dictionary)
    return scored.withColumn(name, tagging.select_labels("scores")).drop("scores")


def compute_label_drift(
    texts: DataFrame, cache: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Count the cached companies that would keep, gain or lose each label if retagged."""
    retagged = _with_labels(texts, dictionary, "fresh").select("ico", "fresh")
    joined = retagged.join(
        cache.select("ico", distinct_non_empty("keywords").alias("cached")), "ico"
    )
    is_fresh, is_cached = (
        F.array_contains(name, F.col("label")) for name in ("fresh", "cached")
    )
    n_kept = F.count_if(is_fresh & is_cached)
    return (
        joined.withColumn("label", F.explode(F.array_union("fresh", "cached")))
        .groupBy("label")
        .agg(
            n_kept.alias("n_kept"),
            F.count_if(~is_cached).alias("n_gained"),
            F.count_if(~is_fresh).alias("n_lost"),
            (n_kept / F.count("*")).alias("agreement"),
        )
    )


def compute_change_impact(
    texts: DataFrame, live: Dictionary, draft: Dictionary
) -> DataFrame:
    """Return the companies whose labels or label order would change under the draft dictionary."""
    tagged = _with_labels(
        _with_labels(texts, live, "old_keywords"), draft, "new_keywords"
    )
    return tagged.filter("old_keywords != new_keywords").selectExpr(
        "ico",
        "old_keywords",
        "new_keywords",
        "array_except(new_keywords, old_keywords) AS gained",
        "array_except(old_keywords, new_keywords) AS lost",
        "get(old_keywords, 0) IS DISTINCT FROM get(new_keywords, 0) AS first_changed",
    )


def coverage(texts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Compute tagging coverage per ``sector``, with untagged companies counted by reason."""
    scored = tagging.count_rule_hits(texts, dictionary).select(
        F.coalesce("sector", F.lit("")).alias("sector"),
        (F.size("scores") > 0).alias("has_hit"),
        F.exists("scores", tagging.meets_min_hits).alias("is_tagged"),
    )
    return scored.groupBy("sector").agg(
        F.count("*").alias("n_companies"),
        F.count_if("is_tagged").alias("n_tagged"),
        F.expr("count_if(has_hit AND NOT is_tagged)").alias("n_below_threshold"),
        F.expr("count_if(NOT has_hit)").alias("n_without_term"),
        (F.count_if("is_tagged") / F.count("*")).alias("coverage"),
    )


def compute_term_usage(texts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count matching companies per rule and term: total, word-start, whole-word and decisive.

    A match is decisive if removing it would drop the rule below ``min_hits``.
    """
    # A company has at most one row per term of a rule, which bounds the window partition size.
    hits = F.count("*").over(Window.partitionBy("ico", "rule_pos"))
    metrics = {
        "n_companies": F.count("*"),
        "n_word_start": F.count_if("starts_word"),
        "n_whole_word": F.count_if("is_whole_word"),
        "n_decisive": F.count_if("is_decisive"),
    }
    usage = (
        tagging.match_terms(texts, dictionary)
        .withColumn("is_decisive", hits == F.col("min_hits"))
        .groupBy("rule_pos", "term")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    all_terms = dictionary.terms.select("rule_pos", "term", "keyword")
    return all_terms.join(usage, ["rule_pos", "term"], "left").fillna(0, list(metrics))


def suggest_terms(texts: DataFrame, dictionary: Dictionary, count: int) -> DataFrame:
    """Return each label's ``count`` most distinctive words that contain no dictionary term."""
    long_words = F.filter(
        words("search_text"), lambda word: F.length(word) >= MIN_CANDIDATE_LENGTH
    )
    # Append a null label to get each word's total company count from the same aggregation.
    labels = F.array_append("labels", F.lit(None).cast("string"))
    counts = materialize(
        _with_labels(texts, dictionary, "labels")
        .select("labels", F.explode(F.array_distinct(long_words)).alias("word"))
        .select("word", F.explode(labels).alias("label"))
        .groupBy("word", "label")
        .count()
        .filter(F.col("count") >= MIN_CANDIDATE_COMPANIES)
    )
    totals = counts.filter("label IS NULL").selectExpr("word", "count AS n_word")
    scored = (
        counts.filter("label IS NOT NULL")
        .withColumnRenamed("count", "n_both")
        .join(tagging.filter_unmatched_rows(totals, "word", dictionary), "word")
        .withColumn("score", F.col("n_both") / (F.col("n_word") + CANDIDATE_DAMPING))
    )
    order = [F.desc("score"), F.desc("n_both"), "word"]
    top_words = top_n_per_key(scored, ["label"], order, count, "word_rank")
    return top_words.select("label", "word", "word_rank", "n_both", "n_word", "score")


def find_unmatched_activities(
    activity_entries: DataFrame, dictionary: Dictionary, count: int
) -> DataFrame:
    """Return the top ``count`` current activities that match no term, by organization count."""
    activities = (
        normalize_activities(filter_current_entries(activity_entries))
        .groupBy("activity")
        .agg(
            F.count_distinct("organization_id").alias("n_organizations"),
            F.count("*").alias("n_entries"),
        )
    )
    order = [-F.col("n_organizations"), F.col("activity")]
    top_unmatched = (
        tagging.filter_unmatched_rows(activities, "activity", dictionary)
        .orderBy(*order)
        .limit(count)
    )
    ranking = F.sort_array(
        F.collect_list(F.struct(*order, "n_organizations", "n_entries"))
    )
    return (
        top_unmatched.agg(ranking.alias("ranking"))
        .select(F.posexplode("ranking").alias("position", "entry"))
        .selectExpr(
            "entry.activity",
            "position + 1 AS activity_rank",
            "entry.n_organizations",
            "entry.n_entries",
        )
    )


def derive_terms(organizations: DataFrame, activity_entries: DataFrame) -> DataFrame:
    """Derive dictionary terms from activity descriptions, with one rule per main activity code.

    Each word is assigned to the code with the most organizations using it.
    """
    activity_codes = organizations.filter(
        "main_activity_code_id IS NOT NULL"
    ).selectExpr("id AS organization_id", "main_activity_code_id AS rule_pos")
    term_counts = (
        skew_join(
            _build_organization_vocabularies(activity_entries),
            activity_codes,
            ["organization_id"],
        )
        .select("rule_pos", F.explode("terms").alias("term"))
        .groupBy("term", "rule_pos")
        .count()
        .filter(F.col("count") >= MIN_DERIVED_ORGANIZATIONS)
    )
    return first_per_key(term_counts, ["term"], [F.desc("count"), "rule_pos"]).select(
        "rule_pos",
        F.col("rule_pos").cast("string").alias("keyword"),
        F.lit(DERIVED_MIN_HITS).alias("min_hits"),
        "term",
    )


def _build_organization_vocabularies(activity_entries: DataFrame) -> DataFrame:
    """Collect each organization's distinct long words into ``terms``.

    Descriptions are aggregated before tokenizing to avoid shuffling one row per word. Very large
    organizations are the exception: they get one row per word to spread the load across tasks.
    """

    def extract_long_words(text: Column) -> Column:
        distinct_words = F.array_distinct(words(text))
        return F.filter(
            distinct_words, lambda word: F.length(word) >= MIN_DERIVED_LENGTH
        )

    entries = activity_entries.filter("organization_id IS NOT NULL")
    small_groups, large_groups = split_large_groups(
        entries, ["organization_id"], MAX_GATHERED_ENTRIES
    )
    aggregated_terms = (
        normalize_activities(small_groups.repartition("organization_id"))
        .groupBy("organization_id")
        .agg(
            extract_long_words(F.concat_ws(" ", F.collect_set("activity"))).alias(
                "terms"
            )
        )
    )
    if large_groups is None:
        return aggregated_terms
    exploded_terms = (
        normalize_activities(large_groups)
        .select(
            "organization_id",
            F.explode(extract_long_words(F.col("activity"))).alias("term"),
        )
        .distinct()
        .select("organization_id", F.array("term").alias("terms"))
    )
    return aggregated_terms.unionByName(exploded_terms)
