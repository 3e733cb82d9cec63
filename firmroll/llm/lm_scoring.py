"""Document likelihood scoring with a unigram subword language model.

A text is modelled as independently drawn pieces followed by an end-of-sequence (EOS) token. Its
probability is the sum over all segmentations, computed exactly by the forward algorithm in log
space. Pieces never cross word boundaries, so each distinct word is scored once in a lexicon.

The pieces come from an existing vocabulary and are fixed. Their weights are initialised from its
scores and fitted to the training documents by expectation-maximisation (EM) over the lattices.
A word-level model with add-one smoothing provides a baseline score.
"""

from dataclasses import dataclass
from functools import partial
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.llm.batches import slices, sum_arrays, text_udf
from firmroll.llm.lattice import Lattice, Vocabulary
from firmroll.llm.rows import join_results, row_key
from firmroll.llm.words import Words, group_sums, lengths_to_offsets
from firmroll.operators.skew import repartition_for_fan_out, skew_join
from firmroll.sources.scratch import Scratch, materialize, eager_shuffle_cleanup

# Prior strength: the vocabulary's scores count as this many observed pieces, plus one EOS token.
PRIOR_PIECES = 1000
# Expected counts are summed as fixed-point integers with this scale factor.
COUNT_RESOLUTION = 4096
# Larger slices deduplicate better, and only a slice's distinct words are looked up or emitted.
WORD_SLICE_BYTES = 8 << 20
# A lattice needs hundreds of bytes of memory per input byte.
LATTICE_BYTES = 128 << 10
# Longer words are excluded from the common-word lookup table sent to every task.
MAX_COMMON_WORD_BYTES = 32


@dataclass(frozen=True)
class PieceModel:
    """Natural log probabilities of a vocabulary's pieces and the EOS token, jointly normalised."""

    vocabulary: Vocabulary
    pieces: np.ndarray
    end: float

    @classmethod
    def from_counts(
        cls, vocabulary: Vocabulary, piece_counts: np.ndarray, n_eos: int
    ) -> "PieceModel":
        weights = piece_counts + PRIOR_PIECES * vocabulary.probabilities
        total = weights.sum() + n_eos + 1
        return cls(vocabulary, np.log(weights / total), log((n_eos + 1) / total))

    def log10_likelihood(self, word: Column) -> Column:
        """Return the log10 marginal probability of a word, or 0 for null."""

        def score_words(words: pa.Array) -> pa.Array:
            return pa.array(
                Lattice(words, self.vocabulary, self.pieces).log_likelihoods()
            )

        return text_udf(score_words, "double", LATTICE_BYTES)(word) / log(10)

    def refit(self, word_counts: DataFrame, n_eos: int) -> "PieceModel":
        """Run one EM iteration over ``word`` and ``count`` rows and return the updated model."""

        def add_expected_counts(totals: np.ndarray, batch: pa.RecordBatch) -> None:
            for rows in slices(batch["word"], LATTICE_BYTES):
                lattice = Lattice(batch["word"][rows], self.vocabulary, self.pieces)
                pieces, counts = lattice.expected_uses(batch["count"][rows].to_numpy())
                np.add.at(
                    totals, pieces, np.rint(counts * COUNT_RESOLUTION).astype(np.int64)
                )

        scaled_counts = sum_arrays(
            word_counts.select("word", "count"), self.pieces.shape, add_expected_counts
        )
        return self.from_counts(
            self.vocabulary, scaled_counts / COUNT_RESOLUTION, n_eos
        )


@dataclass(frozen=True)
class LanguageModel:
    """A piece model and a ``lexicon`` with each training ``word``, its ``count`` and ``score``."""

    pieces: PieceModel
    lexicon: DataFrame
    n_documents: int
    n_tokens: int
    n_distinct: int


def train_language_model(
    docs: DataFrame, vocabulary: Vocabulary, steps: int = 2
) -> LanguageModel:
    """Train a model on the ASCII-lowercased words of ``docs``, with one EOS token per row.

    If ``steps`` is 0 or there are no documents, the pieces keep the vocabulary's original scores.
    """

    def count_words(batches):
        for texts in (batch["text"] for batch in batches):
            for rows in slices(texts, WORD_SLICE_BYTES):
                distinct, codes = Words.of(pc.ascii_lower(texts[rows])).encode()
                yield pa.record_batch({"word": distinct, "count": np.bincount(codes)})

    spark = docs.sparkSession
    n_documents = docs.count()
    partial_counts = docs.select("text").mapInArrow(
        count_words, "word string, count long"
    )
    model = PieceModel.from_counts(
        vocabulary, np.zeros_like(vocabulary.probabilities), 0
    )
    with Scratch(spark) as scratch, eager_shuffle_cleanup(spark):
        totals = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        counts = scratch.materialize(repartition_for_fan_out(totals))
        n_words, n_distinct = counts.agg(F.sum("count"), F.count("*")).first()
        for _ in range(steps):
            model = model.refit(counts, n_documents)
        lexicon = materialize(
            counts.withColumn("score", model.log10_likelihood(F.col("word")))
        )
    n_tokens = (n_words or 0) + n_documents
    n_distinct = n_distinct + bool(n_documents)
    return LanguageModel(model, lexicon, n_documents, n_tokens, n_distinct)


def score_documents(
    docs: DataFrame, model: LanguageModel, n_common: int = 200_000
) -> DataFrame:
    """Add the text's log10 probability under the model (``score``) and baseline (``base_score``).

    ``n_tokens`` counts the words plus EOS, and ``n_known`` counts those seen in training. A null or
    empty text is scored as EOS alone. Texts and words are never truncated. No single segmentation
    is chosen, so there are no ties. Ids may be null, and duplicate rows get identical scores. Empty
    input gives empty output. Other columns are preserved unless their names collide with an output
    column.

    The ``n_common`` most frequent words are sent to every task, which removes the hot keys from the
    lexicon join for the remaining words. ``n_common`` does not affect the result.
    """
    common = (
        model.lexicon.filter(F.octet_length("word") <= MAX_COMMON_WORD_BYTES)
        .orderBy(F.desc("count"), "word")
        .limit(n_common)
        .toArrow()
    )
    schema = "n_words long, n_known long, log_counts double, score double, rare array<string>"
    sum_common_udf = text_udf(
        partial(_sum_common_words, common=common), schema, WORD_SLICE_BYTES
    )
    common_sums = docs.select(
        row_key().alias("key"), sum_common_udf("text").alias("sums")
    )
    rows = materialize(
        common_sums.select(
            F.monotonically_increasing_id().alias("row"), "key", "sums.*"
        )
    )

    rare_words = rows.select("row", F.explode("rare").alias("word"))
    rare_entries = skew_join(rare_words, model.lexicon, ["word"], "left")
    unseen_score = model.pieces.log10_likelihood(
        F.when(F.isnull("count"), F.col("word"))
    )
    rare_sums = (
        rare_entries.withColumn("score", F.coalesce("score", unseen_score))
        .groupBy("row")
        .agg(
            F.count("count").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
            F.sum("score").alias("rare_score"),
        )
    )
    n_tokens = F.col("n_words") + 1
    log_counts = F.expr("log_counts + rare_log_counts") + log10(model.n_documents + 1)
    scores = {
        "n_tokens": n_tokens,
        "n_known": F.expr("n_known + rare_known") + int(model.n_documents > 0),
        "base_score": log_counts
        - n_tokens * log10(model.n_tokens + model.n_distinct + 1),
        "score": F.expr("score + rare_score") + model.pieces.end / log(10),
    }
    grouped = (
        rows.join(rare_sums, "row", "left").fillna(0, rare_sums.columns).groupBy("key")
    )
    return join_results(
        docs, grouped.agg(*(F.max(value).alias(name) for name, value in scores.items()))
    )


def _sum_common_words(texts: pa.Array, common: pa.Table) -> pa.StructArray:
    words = Words.of(pc.ascii_lower(texts))
    distinct, codes = words.encode()
    indices = pc.index_in(distinct, common["word"]).fill_null(-1).to_numpy()[codes]
    n_known = group_sums(indices >= 0, words.counts)
    known_indices = indices[indices >= 0]
    rare_words = distinct.take(codes[indices < 0])
    fields = {
        "n_words": words.counts,
        "n_known": n_known,
        "log_counts": group_sums(
            np.log10(common["count"].to_numpy() + 1)[known_indices], n_known
        ),
        "score": group_sums(common["score"].to_numpy()[known_indices], n_known),
        "rare": pa.ListArray.from_arrays(
            lengths_to_offsets(words.counts - n_known), rare_words
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
