"""Suggest synonyms for dictionary terms using distributional similarity.

Each word is represented by a vector of the context words that co-occur with it more often than
expected by chance, weighted by pointwise mutual information (PMI; Levy and Goldberg, 2014).
Vectors are stored as sparse table rows, so they are built and compared with aggregations and joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.functions.text import STEM_LENGTH, words
from firmroll.operators.dictionary import Dictionary
from firmroll.operators.keyed import first_per_key, top_n_per_key, union_all
from firmroll.operators.skew import repartition_for_fan_out, skew_join
from firmroll.sources.scratch import materialize

# Context window size, in words on each side.
NEIGHBOUR_DISTANCE = 4
# Minimum t-score for a co-occurrence to be significant (95% confidence).
# This filters out stop words, which would link every term to the entire vocabulary.
MIN_T_SCORE = 1.645
# Inflections of a word share a stem and differ only in suffixes of at most this length.
MAX_SUFFIX_LENGTH = 3


def propose_synonyms(
    texts: DataFrame, text_col: str, dictionary: Dictionary, top_n: int
) -> DataFrame:
    """Return the top ``candidate`` words per term and ``relation`` ('inflection' or 'synonym').

    An inflection shares a stem with a word in the term. A synonym does not, but occurs in contexts
    similar to the term's inflections. ``similarity`` is the cosine similarity of their vectors, and
    ``is_matched`` indicates whether any dictionary term already matches the candidate.
    """
    cooccurrences = materialize(_count_cooccurrences(texts, text_col))
    vectors = materialize(_build_word_vectors(cooccurrences))
    terms = first_per_key(dictionary.terms, ["term"], ["rule_pos"]).select(
        "term", "keyword"
    )
    inflections = materialize(
        _find_inflections(terms, cooccurrences.select("word").distinct())
    )
    inflection_vectors = skew_join(inflections, vectors, ["word"])
    term_weights = inflection_vectors.groupBy("term", "neighbour").agg(
        F.sum("weight").alias("weight")
    )
    term_vectors = _normalize_vectors(term_weights, "term").withColumnRenamed(
        "weight", "term_weight"
    )
    products = skew_join(term_vectors, vectors, ["neighbour"]).selectExpr(
        "term", "word", "term_weight * weight AS product", "false AS is_form"
    )
    candidates = (
        union_all(
            [
                products,
                inflections.selectExpr(
                    "term", "word", "0D AS product", "true AS is_form"
                ),
            ]
        )
        .filter("word != term")
        .groupBy("term", F.col("word").alias("candidate"))
        .agg(
            F.when(F.max("is_form"), "inflection")
            .otherwise("synonym")
            .alias("relation"),
            F.sum("product").cast("decimal(7, 6)").cast("double").alias("similarity"),
        )
    )
    order = [F.desc("similarity"), "candidate"]
    top_candidates = top_n_per_key(
        candidates, ["term", "relation"], order, top_n, "candidate_rank"
    )
    return dictionary.find(top_candidates.join(terms, "term"), "candidate").select(
        "term",
        "keyword",
        "relation",
        "candidate_rank",
        "candidate",
        "similarity",
        (F.size("found") > 0).alias("is_matched"),
    )


def _count_cooccurrences(texts: DataFrame, text_col: str) -> DataFrame:
    """Count ``(word, neighbour)`` co-occurrences. ``neighbour`` is null outside the text's bounds.

    Texts are deduplicated first so that boilerplate does not outweigh free text.
    """
    offsets = [
        offset
        for offset in range(-NEIGHBOUR_DISTANCE, NEIGHBOUR_DISTANCE + 1)
        if offset
    ]
    neighbours = F.array(*(F.get("words", F.col("at") + offset) for offset in offsets))
    return (
        repartition_for_fan_out(texts.select(text_col).distinct())
        .select(words(text_col).alias("words"))
        .select("words", F.posexplode("words").alias("at", "word"))
        .select("word", F.explode(neighbours).alias("neighbour"))
        .groupBy("word", "neighbour")
        .count()
    )


def _build_word_vectors(cooccurrences: DataFrame) -> DataFrame:
    pairs = cooccurrences.filter("neighbour IS NOT NULL")
    totals = pairs.groupBy("word").agg(F.sum("count").alias("total"))
    observed = F.col("count")
    frequent_pairs = pairs.filter(observed > MIN_T_SCORE**2)
    for side in ("word", "neighbour"):
        frequent_pairs = skew_join(
            frequent_pairs, totals.toDF(side, f"{side}_total"), [side]
        )
    expected = (
        F.col("word_total")
        / pairs.agg(F.sum("count")).scalar()
        * F.col("neighbour_total")
    )
    # Raw PMI is biased towards rare pairs, so discount low counts.
    weight = F.ln(observed / expected) * observed / (observed + 2)
    significant_pairs = frequent_pairs.filter(
        observed - expected > MIN_T_SCORE * F.sqrt(observed)
    )
    weights = significant_pairs.select("word", "neighbour", weight.alias("weight"))
    return _normalize_vectors(weights, "word")


def _normalize_vectors(weights: DataFrame, key: str) -> DataFrame:
    """L2-normalize each key's full weight vector."""
    weights = materialize(weights)
    norms = weights.groupBy(key).agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    return skew_join(weights, norms, [key]).selectExpr(
        key, "neighbour", "weight / length AS weight"
    )


def _find_inflections(terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return distinct ``(term, word)`` pairs where the word shares a stem with a word in the term."""

    def explode_stems(rows: DataFrame, word_col: str) -> DataFrame:
        word_length = F.length(word_col)
        min_length = F.least(
            F.greatest(word_length - MAX_SUFFIX_LENGTH, F.lit(STEM_LENGTH)), word_length
        )
        stem_lengths = rows.withColumn(
            "length", F.explode(F.sequence(min_length, word_length))
        )
        return stem_lengths.withColumn("stem", F.left(word_col, "length")).drop(
            "length"
        )

    term_stems = explode_stems(
        terms.select("term", F.explode(words("term")).alias("part")), "part"
    )
    return (
        explode_stems(vocabulary, "word")
        .join(term_stems, "stem")
        .select("term", "word")
        .distinct()
    )
