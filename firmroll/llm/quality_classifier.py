"""Quality classifier: a calibrated two-layer network over pooled random-indexing vectors.

Word vectors are learned from all documents without supervision. Only the network is trained on
labels, using a bounded sample of documents. Scores depend only on the document text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.llm.network import Network
from firmroll.llm.random_indexing import WordVectors
from firmroll.llm.rows import join_results
from firmroll.llm.words import group_sums
from firmroll.sources.scratch import (
    get_current_scratch,
    materialize,
    scratch_scope,
    eager_shuffle_cleanup,
)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, feature standardisation parameters and the trained network."""

    vectors: WordVectors
    centre: np.ndarray
    scale: np.ndarray
    network: Network

    def score(self, features: Column) -> Column:
        """Return the probability of quality 1 for a column of pooled features."""
        centre = self.centre
        scale = self.scale
        network = self.network

        def predict_batch(batch: pa.Array) -> pa.Array:
            inputs = batch.flatten().to_numpy().reshape(-1, len(centre))
            return pa.array(network.probabilities((inputs - centre) / scale))

        return F.arrow_udf(predict_batch, "double")(features)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    vectors: WordVectors | None = None,
    max_examples: int = 20_000,
    hidden_units: int = 32,
    steps: int = 1000,
    seed: int = 0,
) -> QualityModel:
    """Train a classifier on ``labels``, which maps ``doc_id`` to a ``quality`` of 0 or 1.

    Word ``vectors`` are learned from ``docs`` unless provided. The network is trained on at most
    ``max_examples`` labelled documents, sampled by id hash. Labels that are null, invalid, have no
    matching document or conflict for the same id are ignored. Duplicate rows count as one example.
    If either class has fewer than two examples, the model always predicts the smoothed positive
    rate.
    """
    vectors = vectors or WordVectors.learn(docs)
    examples = _sample_training_examples(docs, labels, vectors, max_examples, seed)
    widths = vectors.widths
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, widths.sum())
    )
    n_examples = max(len(features), 1)
    centre = features.sum(axis=0, dtype=float) / n_examples
    # Scale each feature group to the same total variance, regardless of its dimensionality.
    variances = group_sums(((features - centre) ** 2).sum(axis=0) / n_examples, widths)
    scale = np.repeat(np.sqrt(variances).clip(min=1e-3), widths)
    inputs = (features - centre) / scale
    targets = examples["label"].to_numpy()
    network = Network.fit(inputs, targets, hidden_units, steps, seed)
    return QualityModel(vectors, centre, scale, network)


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability of quality 1) and ``predicted`` (1 if ``score >= threshold``).

    Null and empty texts are scored as the zero vector, and long texts are not truncated. Ids may be
    null, and duplicate rows get the same score. Empty input gives empty output. Other columns are
    preserved unless they share a name with an output column.
    """
    spark = docs.sparkSession
    outer_scratch = get_current_scratch(spark)
    with scratch_scope(spark), eager_shuffle_cleanup(spark):
        scores = model.vectors.pool(docs).withColumn(
            "score", model.score(F.col("features"))
        )
        scores = outer_scratch.materialize(
            scores.groupBy("key").agg(F.max("score").alias("score"))
        )
    return join_results(docs, scores).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    vectors: WordVectors,
    max_examples: int,
    seed: int,
) -> pa.Table:
    """Collect the ``label`` and pooled ``features`` for a deterministic sample of documents."""
    spark = docs.sparkSession
    sample_hash = F.xxhash64("doc_id", F.lit(seed))
    with scratch_scope(spark), eager_shuffle_cleanup(spark):
        sampled_labels = materialize(
            labels.filter("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
            .filter("label IN (0, 1)")
            .join(docs.select("doc_id"), "doc_id", "left_semi")
            .orderBy(sample_hash, "doc_id")
            .limit(max_examples)
        )
        pooled = vectors.pool(
            docs.join(F.broadcast(sampled_labels), "doc_id", "left_semi")
        )
        examples = pooled.selectExpr("key.id AS doc_id", "features").join(
            sampled_labels, "doc_id"
        )
        return (
            examples.distinct()
            .orderBy(sample_hash, "features")
            .limit(max_examples)
            .toArrow()
        )
