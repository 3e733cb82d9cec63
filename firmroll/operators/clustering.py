"""Text clustering with MLlib's k-means on TF-IDF vectors, using cosine distance."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.functions.text import stem, words
from firmroll.sources.scratch import materialize

# Words in every document need a nonzero weight: cosine distance is undefined for zero vectors.
MIN_WEIGHT = 0.01
SEED = 1


def word_features(
    texts: DataFrame, key_col: str, text_col: str, dimensions: int
) -> DataFrame:
    """Build a binary feature vector, ``present``, from the words and stems in each key's texts."""
    word = F.col("word")
    # Pre-hash into a wider space to bound the size of each key's set during aggregation.
    hashed = F.pmod(F.xxhash64("feature"), F.lit(16 * dimensions))
    word_sets = (
        texts.select(key_col, F.explode(words(text_col)).alias("word"))
        .select(
            key_col,
            F.explode(F.array(word, F.concat(stem(word), F.lit("-")))).alias("feature"),
        )
        .groupBy(key_col)
        .agg(F.collect_set(hashed).alias("words"))
    )
    hashing_tf = HashingTF(
        numFeatures=dimensions, binary=True, inputCol="words", outputCol="present"
    )
    return hashing_tf.transform(word_sets).drop("words")


def cluster_by_words(
    texts: DataFrame,
    key_col: str,
    text_col: str,
    n_clusters: int,
    dimensions: int = 2**15,
    tolerance: float = 0.005,
    max_iterations: int = 1000,
) -> DataFrame:
    """Assign each key a 0-based ``cluster_id`` from the whole words in all its normalized texts.

    Words are hashed into ``dimensions`` features, which bounds the centroid size. Training
    converges when no centroid moves by a cosine distance of more than ``tolerance``.
    """
    features = materialize(word_features(texts, key_col, text_col, dimensions))
    if features.isEmpty():
        return features.select(key_col, F.lit(0).alias("cluster_id"))
    doc_freqs = features.agg(Summarizer.mean(F.col("present"))).first()[0].toArray()
    idf_weights = Vectors.dense(
        MIN_WEIGHT - np.log(np.where(doc_freqs > 0, doc_freqs, 1))
    )
    idf_scaler = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="present", outputCol="features"
    )
    k_means = KMeans(
        k=n_clusters,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=max_iterations,
        tol=tolerance,
        seed=SEED,
        predictionCol="cluster_id",
    )
    # Train on deduplicated vectors so boilerplate cannot seed or attract multiple centroids.
    model = k_means.fit(idf_scaler.transform(features.select("present").distinct()))
    return model.transform(idf_scaler.transform(features)).select(key_col, "cluster_id")
