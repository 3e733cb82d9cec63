"""Prefilter that discards texts that cannot match any window, without building their templates.

Once its slots are removed, a matching text contains the window's literal tokens consecutively. It
therefore contains every anchor (a short n-gram of those tokens), so probing for an anchor at a
fixed stride is sufficient. The filter has no false negatives.

This module uses only built-in DataFrame functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.llm.rows import apply_bloom_filter
from firmroll.llm.templates import extract_literal_tokens, is_placeholder, tokenize
from firmroll.operators.skew import skew_join
from firmroll.sources.scratch import materialize

ANCHOR_WORDS = 4
MAX_STRIDE = 4


def filter_by_anchor(texts_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Return the (``key``, ``text``) rows that may match a window ``template``, ``plain`` or not.

    Up to ``MAX_STRIDE`` hashes are broadcast per window, so the caller must limit the window count.
    """
    words = F.filter("template", lambda token: ~is_placeholder(token)).alias("words")
    literals_df = windows_df.select(
        "plain", words, F.least(F.size(words), F.lit(ANCHOR_WORDS)).alias("n")
    )
    stride = F.least(F.min(_last_start()), F.lit(MAX_STRIDE)).alias("stride")
    probe_specs = [
        row.asDict() for row in literals_df.groupBy("plain", "n").agg(stride).collect()
    ]
    if not probe_specs:
        return texts_df.limit(0)
    spec_col = F.explode(
        F.array(
            *(
                F.struct(*(F.lit(spec[k]).alias(k) for k in spec))
                for spec in probe_specs
            )
        )
    )

    # Each window needs one anchor per offset modulo the stride; the longest is likely the rarest.
    n_chars = F.length(F.array_join(F.slice("words", "start", "n"), ""))
    anchors_df = (
        literals_df.withColumn("way", spec_col)
        .filter("way.plain = plain AND way.n = n")
        .withColumn("start", F.explode(F.sequence(F.lit(1), _last_start())))
        .groupBy(F.xxhash64("plain", "words"), F.expr("start % way.stride"))
        .agg(F.max(F.struct(n_chars, _anchor_hash()))["anchor"].alias("anchor"))
    )
    starts = F.when(_last_start() > 0, F.sequence(F.lit(1), _last_start(), "stride"))
    text = F.col("text")
    candidates_df = materialize(
        texts_df.select(
            "key",
            tokenize(text).alias("tokens"),
            extract_literal_tokens(text).alias("fixed"),
        )
        .withColumn("way", spec_col)
        .selectExpr("key", "way.*", "IF(way.plain, tokens, fixed) AS words")
        .withColumn("start", F.explode(starts))
        .select("key", _anchor_hash())
        .join(F.broadcast(anchors_df.select("anchor")), "anchor", "left_semi")
        .select("key")
        .distinct()
    )
    return skew_join(
        apply_bloom_filter(texts_df, candidates_df, "key"),
        candidates_df,
        ["key"],
        "left_semi",
    )


def _last_start() -> Column:
    return F.expr("size(words) - n + 1")


def _anchor_hash() -> Column:
    tokens = (
        F.expr(f"IF({k} < n, words[start - 1 + {k}], NULL)")
        for k in range(ANCHOR_WORDS)
    )
    return F.xxhash64("plain", *tokens).alias("anchor")
