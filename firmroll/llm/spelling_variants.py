"""Map rare spelling variants in a corpus to similar words that are much more frequent."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.errors import ConfigurationError
from firmroll.llm.gram_lists import find_near_pairs
from firmroll.llm.variable_grams import GramDictionary
from firmroll.operators.skew import repartition_for_fan_out, skew_join
from firmroll.sources.scratch import (
    get_current_scratch,
    materialize,
    scratch_scope,
    eager_shuffle_cleanup,
)

# ASCII letters plus the Latin-1 range U+00C0 to U+00FF.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"


def extract_letter_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of letters, with A-Z lowercased.

    Null and empty texts produce no rows, and duplicate rows are not deduplicated. Only ``doc_id``
    and ``text`` are read.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0)
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    word = F.when(F.col("word").rlike("[A-Z]"), lowercased).otherwise(F.col("word"))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", word)


def group_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: float = 10,
    gram_lengths: range = range(2, 6),
    frequent_share: float = 1e-4,
    max_list_size: int = 20_000,
) -> DataFrame:
    """Return ``form``, ``root``, count ``n``, ``n_near`` and ``form_n`` per distinct ``word``.

    Nulls, words shorter than ``min_length`` code points and words with fewer than ``min_count``
    occurrences are excluded. Two words are neighbours if their Levenshtein distance in code points
    is 1. A word's preferred form is its most frequent neighbour, with ties broken by code point
    order, or null if that neighbour is less than ``min_ratio`` times as frequent. Its root is the
    last word in its chain of preferred forms.

    Words are never truncated, and every input row counts as one occurrence. Empty input gives empty
    output, and only ``word`` is read. The last three parameters affect only performance.
    """
    if (
        min_ratio <= 1
        or not 0 < frequent_share <= 1
        or min(gram_lengths, default=0) < 1
    ):
        raise ConfigurationError(
            "the ratio must exceed 1, the share and gram lengths be positive"
        )
    spark = occurrences.sparkSession
    outer_scratch = get_current_scratch(spark)
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # A single predicate on both columns is not pushed below the aggregation, so it is evaluated
    # once per distinct word.
    is_eligible = F.when(F.col("n") >= min_count, F.length("word")) >= min_length
    with scratch_scope(spark), eager_shuffle_cleanup(spark):
        words = materialize(repartition_for_fan_out(counts.filter(is_eligible)))
        dictionary = GramDictionary.build(words, gram_lengths, frequent_share)
        pairs = find_near_pairs(words, dictionary, max_list_size)
        word_forms = materialize(_with_preferred_forms(words, pairs, min_ratio))
        with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left")
        root = F.coalesce("root", "word").alias("root")
        return outer_scratch.materialize(
            with_roots.select("word", "form", root, "n", "n_near", "form_n")
        )


def _with_preferred_forms(
    words: DataFrame, pairs: DataFrame, min_ratio: float
) -> DataFrame:
    endpoints = pairs.select(F.explode(F.array("a", "b")).alias("word"))
    neighbour_counts = endpoints.groupBy("word").agg(F.count("*").alias("n_near"))
    # Aggregating strings requires a sort, so first filter to the few pairs that can yield a form.
    eligible_pairs = pairs.filter(
        F.greatest("n_a", "n_b") >= min_ratio * F.least("n_a", "n_b")
    )
    candidates = eligible_pairs.selectExpr(
        "if(n_a < n_b, a, b) AS word",
        "struct(-greatest(n_a, n_b) AS rarity, if(n_a < n_b, b, a) AS form) AS offer",
    )
    best_candidates = candidates.groupBy("word").agg(F.min("offer").alias("best"))
    joined = words.join(neighbour_counts, "word", "left").join(
        best_candidates, "word", "left"
    )
    return joined.selectExpr(
        "word",
        "n",
        "coalesce(n_near, 0) AS n_near",
        "best.form",
        "-best.rarity AS form_n",
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer jumping.

    Counts strictly increase along a chain of forms, so chains are short and have no cycles.
    """
    pointers = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined = materialize(
            skew_join(pointers, pointers.toDF("root", "further"), ["root"], "left")
        )
        pointers = joined.selectExpr("word", "coalesce(further, root) AS root")
        if joined.filter("further IS NOT NULL").isEmpty():
            return pointers
