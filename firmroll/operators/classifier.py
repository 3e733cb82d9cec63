"""A text classifier whose model is stored as a table.

Each token votes for the labels that it makes more likely, with a weight of
p(label | token) * ln(p(label | token) / p(label)). Training is an aggregation and prediction is a
join, so neither the vocabulary nor the label set has to fit on one machine.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmroll.functions.text import stem, words
from firmroll.operators.skew import (
    skew_join,
    split_large_groups,
    compute_partition_count,
)
from firmroll.session import max_group_rows
from firmroll.sources.scratch import materialize
from firmroll.sources.store import TableStore

# Added to each token's total count to down-weight rare tokens.
SMOOTHING = 3
# Target number of texts or word lists processed per task, regardless of input size.
TEXTS_PER_TASK = 125_000
# Target number of words per prediction block. A token's votes are shuffled once per block.
WORDS_PER_BLOCK = 500_000


def build_vocabularies(texts: DataFrame, key: str, text: str) -> DataFrame:
    """Collect the distinct ``words`` across all normalized texts of each ``id``.

    An id with too many texts for one task is split into several rows with disjoint word sets.
    """
    df = texts.select(F.col(key).alias("id"), F.col(text).alias("text"))
    n_partitions = compute_partition_count(df, TEXTS_PER_TASK)
    small, large = split_large_groups(df, ["id"], max_group_rows(df.sparkSession))
    distinct_words = F.array_distinct(words(F.array_join(F.collect_list("text"), " ")))
    small_vocab = (
        small.repartition(n_partitions, "id")
        .groupBy("id")
        .agg(distinct_words.alias("words"))
    )
    if large is None:
        return small_vocab
    pairs = large.select("id", F.explode(words("text")).alias("word")).distinct()
    buckets = pairs.groupBy(
        "id", F.pmod(F.xxhash64("word"), F.lit(n_partitions)).alias("piece")
    )
    return small_vocab.unionByName(
        buckets.agg(F.collect_list("word").alias("words")).drop("piece")
    )


def _word_and_stem(word: Column) -> Column:
    """Expand a word into two tokens: the word itself and its stem."""
    return F.array(word, F.concat(stem(word), F.lit("-")))


def _count_votes(asked: pa.Table, ballots: pa.Table) -> pa.Table:
    """Return the top-scoring label for each ``id`` with a known token; ties go to the lowest label.

    ``asked`` holds ``tokens`` lists, and ``ballots`` holds the ``labels`` and ``votes`` of each
    ``token``. In the output, ``most`` is the top score and ``total`` is the sum over all labels.
    """
    ids = pc.unique(asked["id"])
    flat_labels = pc.list_flatten(ballots["labels"])
    labels = pc.unique(flat_labels).sort()
    label_indices = pc.index_in(flat_labels, labels).to_numpy()
    votes = pc.list_flatten(ballots["votes"]).to_numpy()
    lengths = pc.list_value_length(ballots["votes"]).to_numpy()
    ends = np.cumsum(lengths)

    tokens = asked["tokens"].combine_chunks()
    id_indices = pc.index_in(asked["id"], ids).take(pc.list_parent_indices(tokens))
    token_indices = pc.index_in(tokens.flatten(), ballots["token"].combine_chunks())
    matches = (
        pa.table({"voter": id_indices, "ballot": token_indices})
        .drop_null()
        .sort_by("voter")
    )
    matched_indices, starts = np.unique(matches["voter"].to_numpy(), return_index=True)
    results = np.zeros((len(matched_indices), 3), np.int64)
    for result, token_ids in zip(
        results, np.split(matches["ballot"].to_numpy(), starts[1:])
    ):
        token_ids, token_counts = np.unique(token_ids, return_counts=True)
        sizes = lengths[token_ids]
        scores = np.zeros(len(labels), np.int64)
        positions = np.repeat(ends[token_ids] - np.cumsum(sizes), sizes) + np.arange(
            sizes.sum()
        )
        np.add.at(
            scores,
            label_indices[positions],
            votes[positions] * np.repeat(token_counts, sizes),
        )
        result[:] = scores.argmax(), scores.max(), scores.sum()
    best, top_score, total = results.T
    columns = {
        "id": ids.take(matched_indices),
        "label": labels.take(best),
        "most": top_score,
        "total": total,
    }
    return pa.table(columns)


@dataclass(frozen=True)
class TokenClassifier:
    """A classifier with one ``weight`` per ``token`` and ``label``.

    The single row with a null token holds the fallback: the most frequent label and its prior.
    """

    weights: DataFrame

    @staticmethod
    def train(vocabulary: DataFrame, examples: DataFrame) -> "TokenClassifier":
        """Train on the words of ``examples``, which must have one ``label`` per ``id``."""
        priors = examples.groupBy("label").agg(
            (F.count("*") / examples.agg(F.count("*")).scalar()).alias("prior")
        )
        repartitioned = vocabulary.repartition(
            compute_partition_count(vocabulary, TEXTS_PER_TASK), "id"
        )
        counts = (
            repartitioned.join(examples.select("id", "label"), "id")
            .select(F.explode("words").alias("word"), "label")
            .groupBy("word", "label")
            .count()
            .withColumn("token", F.explode(_word_and_stem(F.col("word"))))
            .groupBy("token", "label")
            .agg(F.sum("count").alias("count"))
            .withColumn("total", F.sum("count").over(Window.partitionBy("token")))
        )
        weight = F.expr(f"count / (total + {SMOOTHING}) * ln(count / total / prior)")
        with_priors = skew_join(counts, priors, ["label"])
        token_weights = with_priors.select("token", "label", weight.alias("weight"))
        fallback = priors.orderBy(F.desc("prior"), "label").limit(1)
        return TokenClassifier(
            token_weights.filter("weight > 0").unionByName(
                fallback.selectExpr("string(NULL) AS token", "label", "prior AS weight")
            )
        )

    def save(self, store: TableStore, name: str) -> None:
        store.save(name, self.weights)

    @staticmethod
    def load(store: TableStore, name: str) -> "TokenClassifier":
        return TokenClassifier(store.current().read(name))

    def predict(self, vocabulary: DataFrame, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``confidence`` (its vote share) to rows with an ``id``.

        Rows with no known token fall back to the most frequent label. Votes are summed as
        integers, so identical texts get identical results regardless of token order.
        """
        features = materialize(
            skew_join(vocabulary, rows.select("id"), ["id"], "left_semi")
        )
        predictions = self._tallies(features).selectExpr(
            "id", "struct(label AS prediction, most / total AS confidence) AS winner"
        )
        fallback = self.weights.filter("token IS NULL").select(
            F.struct(
                F.col("label").alias("prediction"), F.col("weight").alias("confidence")
            )
        )
        with_predictions = rows.join(predictions, "id", "left").withColumn(
            "winner", F.coalesce("winner", fallback.scalar())
        )
        return with_predictions.select(*rows.columns, "winner.*")

    def _tallies(self, asked: DataFrame) -> DataFrame:
        """Cogroup each block of ids with the votes of its distinct tokens, then sum the votes.

        Joining the weights to every token occurrence would fan out to words times labels rows.
        """
        n_blocks = (
            1 + (asked.agg(F.sum(F.size("words"))).first()[0] or 0) // WORDS_PER_BLOCK
        )
        # Over-partition so that multiple blocks are unlikely to hash to the same task.
        n_partitions = 4 * n_blocks
        blocks = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
        blocks = blocks.repartition(n_partitions, "block").select(
            "block",
            "id",
            F.flatten(F.transform("words", _word_and_stem)).alias("tokens"),
        )
        block_tokens = blocks.selectExpr(
            "block AS needed_in", "explode_outer(tokens) AS token"
        )
        vote = F.struct("label", F.ceil(F.col("weight") * 1e9).alias("votes"))
        by_token = self.weights.groupBy("token").agg(
            F.collect_list(vote).alias("given")
        )
        by_token = by_token.selectExpr(
            "token", "given.label AS labels", "given.votes AS votes"
        )
        block_votes = skew_join(
            block_tokens.distinct(), by_token, ["token"]
        ).repartition(n_partitions, "needed_in")
        key_schema = StructType(
            [asked.schema["id"], self.weights.schema["label"]]
        ).toNullable()
        cogrouped = blocks.groupBy("block").cogroup(block_votes.groupBy("needed_in"))
        return cogrouped.applyInArrow(
            _count_votes, key_schema.add("most", "long").add("total", "long")
        )
