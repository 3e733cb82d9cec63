"""Jobs that run each corpus operator on a folder of Parquet tables with production parameters.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Jobs that train a model hold out a
fixed fold of the documents and flag it in the output, so that the model can be evaluated.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.errors import ConfigurationError
from firmroll.llm.decontamination import flag_leaks, index_benchmark
from firmroll.llm.fill_in_middle import fill_in_middle, restore_text
from firmroll.llm.html_extraction import extract_main_text, train_block_tree
from firmroll.llm.labelled_pages import generate_labelled_pages
from firmroll.llm.language_id import identify_languages, train_language_profiles
from firmroll.llm.lattice import Vocabulary
from firmroll.llm.lm_scoring import score_documents, train_language_model
from firmroll.llm.minhash import group_similar
from firmroll.llm.mixing import assign_round_robin_weights, plan_mix
from firmroll.llm.quality_classifier import classify_quality, train_quality_model
from firmroll.llm.quality_rules import evaluate_quality
from firmroll.llm.rows import collapse_white_space
from firmroll.llm.simhash import group_near_duplicates
from firmroll.llm.substring_dedup import remove_repeats
from firmroll.llm.token_counts import TokenizerFile, count_tokens
from firmroll.operators.skew import ensure_min_parallelism
from firmroll.sources.scratch import resolve_output_path

CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (1, 2, 3)
# Each pair is (number of folds, held-out fold index).
LANGUAGE_MODEL_FOLD = (7, 2)
QUALITY_FOLD = (5, 0)
LANGUAGE_FOLD = (4, 2)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(n_folds: int, fold: int) -> Column:
    """Flag rows assigned to ``fold`` by the CRC-32 of their id string. Null ids are never held out."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold).alias("held_out")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quality labels, excluding the held-out fold."""
    return read_corpus_table(spark, folder, "labels").filter(~held_out(*QUALITY_FOLD))


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length.

    Pass a ``cache`` folder to reuse counts across runs; otherwise every run recomputes them.
    """
    tokenizer_file = TokenizerFile.read(
        tokenizer or _tokenizer_path("byte_bpe_50k.json")
    )
    counts = count_tokens(
        _read_documents(spark, folder),
        tokenizer_file,
        resolve_output_path(spark, cache),
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def quality_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic quality signals and the prediction from weighted rule votes."""
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    predictions = evaluate_quality(_read_documents(spark, folder))
    return predictions.select(
        "doc_id", *signal_cols, "base_failed", "kept", "probability"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed as duplicates of earlier documents, and hash the remaining text."""
    deduplicated = remove_repeats(_read_documents(spark, folder), window=50)
    digest = F.sha2(collapse_white_space(F.col("text")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words each document contributes to a data mix the size of the corpus."""
    docs = read_corpus_table(spark, folder, "documents")
    mix_plan = plan_mix(
        docs,
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        budget_share=1.0,
        max_copies=3,
    )
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def likelihood_scores(
    spark: SparkSession, folder: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the subword model and a word-level baseline."""
    docs = _read_documents(spark, folder)
    is_held_out = held_out(*LANGUAGE_MODEL_FOLD)
    subword_vocabulary = Vocabulary.read(
        vocabulary or _tokenizer_path("piece_bpe_32k.model")
    )
    model = train_language_model(docs.filter(~is_held_out), subword_vocabulary)
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    scored = score_documents(docs, model)
    return scored.select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the quality classifier and return each document's score and predicted label."""
    docs = _read_documents(spark, folder)
    model = train_quality_model(docs, training_labels(spark, folder))
    scored = classify_quality(docs, model, threshold=0.3)
    return scored.select("doc_id", held_out(*QUALITY_FOLD), "score", "predicted")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page."""
    pages = ensure_min_parallelism(read_corpus_table(spark, folder, "pages"))
    extracted = extract_main_text(
        pages, train_block_tree(generate_labelled_pages(spark))
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's primary language and the proportions of all detected languages."""
    docs = _read_documents(spark, folder)
    is_held_out = held_out(*LANGUAGE_FOLD)
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~is_held_out))
    )
    return predictions.select("doc_id", is_held_out, "lang_pred", "score", "languages")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first id in its near-duplicate cluster."""
    clusters = group_near_duplicates(
        _read_documents(spark, folder), shingle_words=4, max_distance=4
    )
    fingerprint_hex = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return clusters.select("doc_id", fingerprint_hex, "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark contamination flag, leak count and longest leak location."""
    index = index_benchmark(read_corpus_table(spark, folder, "benchmark"))
    flagged = flag_leaks(read_corpus_table(spark, folder, "documents"), index)
    return flagged.select("doc_id", "contaminated", "n_leaks", "leak")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 80%."""
    clusters = group_similar(
        _read_documents(spark, folder), shingle_words=2, min_percent=80
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return line-level fill-in-the-middle splits, with hashes of the output and restored text."""
    docs = _read_documents(spark, folder)
    examples = fill_in_middle(docs, unit="line", seed=7, percent=100, spm_percent=50)
    texts = {
        "output": F.col("output"),
        "restored": restore_text(F.col("output"), F.col("form")),
    }
    digests = (
        F.sha2(text, 256).alias(f"{name}_sha256") for name, text in texts.items()
    )
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", *digests
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_parallelism(read_corpus_table(spark, folder, "documents"))


def _tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(f"give the path of {name} or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
