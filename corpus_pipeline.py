"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the session, the previous stage's output, and the directory containing the other
tables. Every result is materialized to Parquet, so no stage is recomputed.

All stages accept nulls in any column and texts of any length, return empty output for empty input,
and pass extra columns through unchanged, regardless of their names. They require ``doc_id`` and
``text``; only the last stage also requires ``source``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.llm.decontamination import flag_leaks, index_benchmark
from firmroll.llm.mixing import assign_round_robin_weights, plan_mix, explode_copies
from firmroll.llm.quality_classifier import classify_quality, train_quality_model
from firmroll.llm.queries import SOURCE_WEIGHTS, read_corpus_table, training_labels
from firmroll.llm.simhash import deduplicate_documents
from firmroll.llm.substring_dedup import remove_repeats
from firmroll.operators.skew import ensure_min_parallelism
from firmroll.sources.scratch import Scratch, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the quality labels.

    The threshold is inclusive. Null and empty texts get the same prediction, as do duplicate rows.
    If there are no usable labels, all documents are kept.
    """
    model = train_quality_model(docs, training_labels(spark, sf_dir))
    return _unpack_columns(
        classify_quality(_pack_columns(docs), model, threshold=0.3).filter(
            "predicted = 1"
        ),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the smallest id.

    Null and empty texts form one cluster. Null ids sort last, and ties are broken by hash.
    """
    return deduplicate_documents(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, dropping documents that lose every word.

    Null, empty and short texts are unchanged, as are rows with a null id. Rows with the same id
    are not deduplicated against each other. ``n_chars`` is recomputed.
    """
    deduped_df = remove_repeats(_pack_columns(docs), window=50).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    result_df = _unpack_columns(deduped_df, docs)
    if "n_chars" not in docs.columns:
        return result_df
    return result_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted values.

    Boilerplate shared by many items does not count as a leak. Null and empty texts are kept. Ids
    do not affect matching, so duplicate rows are kept or dropped together.
    """
    index = index_benchmark(read_corpus_table(spark, sf_dir, "benchmark"))
    return _unpack_columns(
        flag_leaks(_pack_columns(docs), index).filter("NOT contaminated"), docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights, adding a ``copy`` index.

    Null is treated as a separate source, and texts without words are dropped. Duplicate rows get
    the same copies. If the input already has a ``copy`` column, underscores are appended to the
    new column's name until it is unique.
    """
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    copy_col = "copy"
    while copy_col in map(str.lower, docs.columns):
        copy_col += "_"
    planned_df = plan_mix(
        _pack_columns(docs, "source"), weights, budget_share=1.0, max_copies=3
    )
    return _unpack_columns(
        explode_copies(planned_df), docs, F.col("copy").alias(copy_col)
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    A stage's scratch tables and materialized input are deleted as soon as its output is written.
    """
    docs = ensure_min_parallelism(read_corpus_table(spark, sf_dir, "documents"))
    scratch = Scratch(spark)
    for _, stage in STAGES:
        with scratch, scratch_scope(spark):
            scratch = Scratch(spark)
            docs = scratch.materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Pack passthrough columns into a struct so operator output columns cannot overwrite them."""
    passthrough = F.struct(
        *(f"`{name.replace('`', '``')}`" for name in docs.drop("text").columns)
    )
    return docs.select("doc_id", "text", *required_cols, passthrough.alias("others"))


def _unpack_columns(
    packed_df: DataFrame, docs: DataFrame, *extra_cols: Column
) -> DataFrame:
    passthrough = packed_df["others"]
    columns = (
        name if name == "text" else passthrough[name].alias(name)
        for name in docs.columns
    )
    return packed_df.select(*columns, *extra_cols)
