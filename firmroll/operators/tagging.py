"""Tag rows with ranked business segments.

Scores are stored in an array column with one element per matched rule, so filtering, ranking and
truncating them requires no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll import schemas
from firmroll.functions.text import normalize_search_fields
from firmroll.operators.dictionary import Dictionary
from firmroll.operators.skew import skew_join

# Default and maximum limits on the number of labels per row.
DEFAULT_LIMIT = 30
MAX_LIMIT = 100

Fields = Sequence[str] | Column


def build_search_text(
    rows: DataFrame, fields: Fields = schemas.TAGGED_FIELDS
) -> DataFrame:
    """Add ``search_text`` (the distinct normalized fields, in order) and their count, ``n_fields``.

    ``fields`` is a sequence of text column names or a string array column. Fields are joined with a
    single space, so a phrase can match across field boundaries.
    """
    texts = fields if isinstance(fields, Column) else F.array(*fields)
    return (
        rows.withColumn("_fields", normalize_search_fields(texts))
        .withColumns(
            {"search_text": F.array_join("_fields", " "), "n_fields": F.size("_fields")}
        )
        .drop("_fields")
    )


def match_terms(texts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return one row per input row, rule and ``term`` of that rule found in ``search_text``.

    Replaces ``search_text`` with match details: ``first_at`` (1-based, in code points) and the
    ``starts_word`` and ``is_whole_word`` flags, each true if any occurrence qualifies.
    """
    space, padded = F.lit(" "), F.col("_padded")
    matches = (
        dictionary.find(texts, "search_text")
        .withColumn("_padded", F.concat(space, "search_text", space))
        .withColumn("term", F.explode("found"))
        .withColumns(
            {
                "first_at": F.instr("search_text", F.col("term")),
                "starts_word": padded.contains(F.concat(space, "term")),
                "is_whole_word": padded.contains(F.concat(space, "term", space)),
            }
        )
    )
    return skew_join(
        matches.drop("found", "search_text", "_padded"), dictionary.terms, ["term"]
    )


def filter_unmatched_rows(
    rows: DataFrame, text_col: str, dictionary: Dictionary
) -> DataFrame:
    """Return rows whose already normalized ``text_col`` contains no dictionary term."""
    return dictionary.find(rows, text_col).filter(F.size("found") == 0).drop("found")


def count_rule_hits(texts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Add ``scores``. Hits count a rule's distinct terms in ``search_text``, not occurrences."""
    return dictionary.score(texts, "search_text")


def meets_min_hits(score: Column) -> Column:
    """Check whether a score meets its rule's ``min_hits`` threshold."""
    return score["hits"] >= score["min_hits"]


def filter_by_min_hits(scores: Column | str) -> Column:
    """Keep the scores that meet their rule's ``min_hits`` threshold."""
    return F.filter(scores, meets_min_hits)


def rank_scores(scores: Column | str) -> Column:
    """Sort scores by hits in descending order, breaking ties by rule order in the dictionary."""
    with_sort_keys = F.transform(
        scores,
        lambda score: F.struct(-score["hits"], score["rule_pos"], score.alias("score")),
    )
    return F.sort_array(with_sort_keys)["score"]


def top_labels(ranked_scores: Column, limit: int = DEFAULT_LIMIT) -> Column:
    """Return the top distinct labels from ranked scores. ``limit`` is clamped to [1, 100]."""
    return F.slice(
        F.array_distinct(ranked_scores["keyword"]), 1, min(max(limit, 1), MAX_LIMIT)
    )


def select_labels(scores: Column | str, limit: int = DEFAULT_LIMIT) -> Column:
    """Return ranked labels for passing scores. Hits are not summed across rules sharing a label."""
    return top_labels(rank_scores(filter_by_min_hits(scores)), limit)


def explode_scores(scored: DataFrame) -> DataFrame:
    """Explode ``scores``, adding a ``passed`` flag and a 1-based ``rule_rank`` for passing scores."""
    failed_scores = F.filter("scores", lambda score: ~meets_min_hits(score))
    ordered_scores = F.concat(rank_scores(filter_by_min_hits("scores")), failed_scores)
    exploded = scored.select(
        "*", F.posexplode(ordered_scores).alias("position", "score")
    )
    passed = meets_min_hits(F.col("score"))
    return exploded.select(
        *(name for name in scored.columns if name != "scores"),
        "score.*",
        passed.alias("passed"),
        F.when(passed, F.col("position") + 1).alias("rule_rank"),
    )


def tag_rows(
    rows: DataFrame,
    dictionary: Dictionary,
    fields: Fields = schemas.TAGGED_FIELDS,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Add or replace ``keywords`` with ranked labels, or an empty array if nothing matches."""
    scored = count_rule_hits(build_search_text(rows, fields), dictionary)
    passthrough_cols = [name for name in rows.columns if name != "keywords"]
    return scored.select(
        *passthrough_cols, select_labels("scores", limit).alias("keywords")
    )


def tag_slot(slot: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Add ``keywords`` to a slot table: labels for company rows and null for the metadata row."""
    tagged = tag_rows(slot, dictionary)
    return tagged.withColumn(
        "keywords", F.when(F.col("row_type") == "company", F.col("keywords"))
    )
