"""Detect benchmark items in documents, even when numbers, names or units have been substituted.

Both sides are converted to templates, once as plain tokens and once with typed placeholders, and
template windows are joined on their hash. Windows with the same document-to-item offset form a
passage. A passage is a leak if its slots map consistently: equal values in the item are equal in
the document, and distinct values stay distinct.

Identical windows from multiple items form one equivalence class with a member count. Boilerplate
shared by many items, such as an instruction, therefore does not count as evidence of a leak, and
joins do not fan out per item.

This module uses only built-in DataFrame functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmroll.errors import ConfigurationError
from firmroll.llm.anchors import filter_by_anchor
from firmroll.llm.rows import join_results, row_key
from firmroll.llm.templates import (
    is_placeholder,
    slot_values,
    build_templates,
    window_content,
    window_hash,
)
from firmroll.operators.skew import skew_join
from firmroll.sources.scratch import materialize

LEAK_FIELDS = (
    "item_id",
    "n_items",
    "evidence",
    "start",
    "end",
    "n_tokens",
    "reparameterised",
)


@dataclass(frozen=True)
class BenchmarkIndex:
    """Index of the distinct ``windows`` that indicate a leak, each with its first matching item.

    ``members`` maps each window hash (``evidence``) to every ``item_id`` that has the window.
    """

    windows: DataFrame
    members: DataFrame


def index_benchmark(
    benchmark: DataFrame, window: int = 13, min_plain_words: int = 5
) -> BenchmarkIndex:
    """Index the items in ``benchmark``, which must have ``item_id`` and ``text`` columns.

    An item shorter than ``window`` forms a single window, however short. An item's distinctive
    words are those shared with the fewest other items. A window counts as evidence if at least half
    its words are distinctive, or if no window of the item has more, so every item has evidence. A
    window with placeholders also needs ``min_plain_words`` literal tokens; otherwise
    "Who wrote <name>" would match every question of that form.

    Null ids are allowed and sort last. Items with null text or no tokens match nothing.
    """
    if min(window, min_plain_words) < 1:
        raise ConfigurationError("a window needs at least one token and one plain word")
    items_df = materialize(_build_item_templates(benchmark))
    # Items sharing a template need separate checks only if their value repetition patterns differ.
    first_item = F.min_by(
        F.struct("*"), F.struct(_nulls_last("item_id"), "tokens")
    ).alias("first")
    variants_df = items_df.groupBy("form", "repeats").agg(first_item).select("first.*")
    in_bounds = F.expr("start + length - 1 <= size(template)")
    positions_df = materialize(
        variants_df.withColumn("length", F.least(F.lit(window), F.size("template")))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("template"))))
        .select(
            *("form", "repeats", "item_id", "lowered", "plain", "start", "length"),
            F.when(in_bounds, window_hash()).alias("evidence"),
            F.when(in_bounds, window_content()).alias("item"),
        )
    )
    n_plain = F.size(F.filter("item.template", lambda token: ~is_placeholder(token)))
    distinctive_df = _select_distinctive_windows(positions_df, window).filter(
        F.col("plain") | (n_plain >= min_plain_words)
    )
    distinctive_df = materialize(distinctive_df)

    class_keys = ["evidence", "lowered"]
    forms_df = distinctive_df.groupBy(*class_keys, "form").agg(
        F.min(_nulls_last("item_id")).alias("first")
    )
    item_counts_df = (
        items_df.select("form", "item_id").distinct().groupBy("form").count()
    )
    classes = skew_join(forms_df, item_counts_df, ["form"]).groupBy(*class_keys)
    classes = classes.agg(F.expr("min(struct(first, form)).form"), F.sum("count"))
    windows_df = skew_join(
        distinctive_df,
        classes.toDF(*class_keys, "form", "n_items"),
        [*class_keys, "form"],
    )
    members_df = (
        skew_join(items_df, forms_df, ["form"]).select("evidence", "item_id").distinct()
    )
    return BenchmarkIndex(materialize(windows_df.drop("start")), members_df)


def find_leaks(docs: DataFrame, index: BenchmarkIndex, **options: float) -> DataFrame:
    """Return the longest leaked passage for each distinct document and item it contains.

    The passage spans the document's tokens from ``start`` up to ``end``, corresponds to
    ``n_tokens`` item tokens and may be ``reparameterised``. Length ties go to an unmodified
    passage, then the earliest. ``n_items`` counts the items that match as well as ``item_id`` does;
    look them up in ``index.members`` by ``evidence``. See ``flag_leaks`` for options and rules.
    """
    return _find_longest_leaks(docs, index, **options).select(
        F.col("key.id").alias("doc_id"), *LEAK_FIELDS
    )


def flag_leaks(docs: DataFrame, index: BenchmarkIndex, **options: float) -> DataFrame:
    """Add ``contaminated``, ``n_leaks`` and the longest ``leak``, as described in ``find_leaks``.

    A token-for-token match is always a leak, regardless of case and punctuation. A match with
    substituted values is a leak if at least ``min_consistency`` (default 0.8, inclusive) of its
    substitutions are one-to-one. Filter on ``leak.n_tokens`` to ignore very short items.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Long texts are
    searched in full. Ids may be null, and duplicate rows get identical results. Empty input gives
    empty output. Other columns pass through unless their names collide with an output column.

    For up to ``max_broadcast_windows`` (default 5 million) windows, the window and anchor hashes
    are broadcast, so few texts need templates and only matching windows pass the scan stage. Larger
    benchmarks fall back to shuffling all windows, with the same result.
    """
    longest_leak = F.min_by(
        F.struct(*LEAK_FIELDS), F.struct(_rank(), _nulls_last("item_id"))
    ).alias("leak")
    leaks_df = _find_longest_leaks(docs, index, **options)
    summary_df = leaks_df.groupBy("key").agg(
        F.count("*").alias("n_leaks"), longest_leak
    )
    flagged_df = join_results(docs, materialize(summary_df)).withColumn(
        "n_leaks", F.nvl("n_leaks", F.lit(0))
    )
    return flagged_df.withColumn("contaminated", F.col("n_leaks") > 0)


def _nulls_last(col_name: str) -> Column:
    return F.struct(F.isnull(col_name).alias("missing"), col_name)


def _rank() -> Column:
    return F.struct(
        -F.col("n_tokens"), "reparameterised", "start", "end", "n_items", "evidence"
    )


def _build_item_templates(benchmark: DataFrame) -> DataFrame:
    """Build item templates, hashing each template (``form``) and value pattern (``repeats``)."""
    # No names are detected in lowercased text, so it matches all-lowercase or all-caps variants.
    case_variants = "stack(2, false, text, true, lower(text)) AS (lowered, text)"
    items_df = build_templates(benchmark.selectExpr("item_id", case_variants))
    slot_tokens = F.filter(
        "tokens", lambda _, i: ~F.col("plain") & is_placeholder(F.col("kinds")[i])
    )
    repeat_pattern = F.transform(
        "fillers", lambda token: F.array_position("fillers", token)
    )
    return (
        items_df.filter("size(template) > 0 AND NOT (lowered AND plain)")
        .withColumn("fillers", slot_tokens)
        .withColumn(
            "form", F.sha2(F.concat_ws(" ", "lowered", "plain", "template"), 256)
        )
        .withColumn("repeats", F.xxhash64(repeat_pattern))
    )


def _select_distinctive_windows(positions_df: DataFrame, window: int) -> DataFrame:
    """Filter template positions to the windows with enough of an item's distinctive words."""
    counts_df = positions_df.groupBy("evidence", "lowered").agg(
        F.count_distinct("form").alias("n_forms")
    )
    item_spec = Window.partitionBy("form", "repeats")
    ordered_spec = item_spec.orderBy("start")
    return (
        skew_join(positions_df, counts_df, ["evidence", "lowered"], "left")
        .withColumn(
            "shared_by", F.max("n_forms").over(ordered_spec.rowsBetween(1 - window, 0))
        )
        .withColumn("own", F.col("shared_by") == F.min("shared_by").over(item_spec))
        .withColumn(
            "n_own", F.count_if("own").over(ordered_spec.rowsBetween(0, window - 1))
        )
        .withColumn("most_own", F.max("n_own").over(item_spec))
        .filter("item IS NOT NULL AND (2 * n_own >= length OR n_own = most_own)")
        .select(*positions_df.columns)
    )


def _find_longest_leaks(
    docs: DataFrame,
    index: BenchmarkIndex,
    min_consistency: float = 0.8,
    max_broadcast_windows: int = 5_000_000,
) -> DataFrame:
    item_values, doc_values = (slot_values(F.col(side)) for side in ("item", "doc"))
    passages_df = (
        _match_windows(docs, index.windows, max_broadcast_windows)
        .withColumn(
            "slots", F.arrays_zip(item_values.alias("asked"), doc_values.alias("found"))
        )
        .groupBy(
            "key",
            "form",
            "repeats",
            "item_id",
            F.expr("doc.start - item.start AS shift"),
        )
        .agg(
            F.expr("min(doc.first) AS start"),
            F.expr("max(doc.end) AS end"),
            F.expr("max(item.end) - min(item.first) AS n_tokens"),
            F.expr("min(n_items) AS n_items"),
            F.expr("min(struct(n_items, evidence)).evidence AS evidence"),
            F.expr(
                "array_distinct(flatten(collect_set(IF(plain, NULL, slots)))) AS slots"
            ),
        )
    )
    distinct_counts = (
        F.size(F.array_distinct(f"slots.{side}")) for side in ("asked", "found")
    )
    has_substitutions = F.exists("slots", lambda slot: slot["asked"] != slot["found"])
    return (
        passages_df.filter(
            F.least(*distinct_counts) >= min_consistency * F.size("slots")
        )
        .withColumn("reparameterised", has_substitutions)
        .groupBy("key", "item_id")
        .agg(F.min_by(F.struct(*LEAK_FIELDS), _rank()).alias("leak"))
        .select("key", "leak.*")
    )


def _match_windows(
    docs: DataFrame, item_windows_df: DataFrame, max_broadcast_windows: int
) -> DataFrame:
    """Join each ``doc`` window to the indexed ``item`` window with the same template."""
    n_windows, *length_sets = item_windows_df.selectExpr(
        "count(*)",
        "collect_set(length) FILTER (WHERE plain)",
        "collect_set(length) FILTER (WHERE NOT plain)",
    ).first()
    plain_lengths, slotted_lengths = (
        F.array(*map(F.lit, sorted(lengths))).cast("array<int>")
        for lengths in length_sets
    )
    last_start = F.size("template") - F.col("length") + 1
    texts_df = docs.select(row_key().alias("key"), "text")
    can_broadcast = n_windows <= max_broadcast_windows
    if can_broadcast:
        texts_df = filter_by_anchor(
            texts_df, item_windows_df.select("plain", "item.template")
        )
    doc_windows_df = (
        build_templates(texts_df)
        .withColumn(
            "length",
            F.explode(F.when(F.col("plain"), plain_lengths).otherwise(slotted_lengths)),
        )
        .withColumn(
            "start", F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start)))
        )
        .withColumn("evidence", window_hash())
    )
    if can_broadcast:
        doc_windows_df = doc_windows_df.join(
            F.broadcast(item_windows_df.select("evidence")), "evidence", "left_semi"
        )
    candidates_df = doc_windows_df.select(
        "evidence", "key", window_content().alias("doc")
    )
    # Without IS TRUE, Spark would infer a not-null filter and extract every window to evaluate it.
    return candidates_df.join(item_windows_df, "evidence").filter(
        "(doc.template = item.template) IS TRUE"
    )
