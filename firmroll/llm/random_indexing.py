"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), pooled per document.

Each word and character is hashed to a fixed random index vector. A word vector has three parts:
context (the sum of its neighbours' index vectors across the corpus), spelling (the mean of its
characters' index vectors, which also covers unseen words) and identity (its own index vector).

Context vectors are stored in a table with one row per distinct word, lowercased and stripped of
trailing punctuation. The most frequent words are sent to every task, which removes the hot keys
from the join that looks up the rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.llm.batches import slices, limit_arrow_batch_size, text_udf
from firmroll.llm.rows import row_key
from firmroll.llm.vector_sums import packed, sum_vectors, unpack_vectors
from firmroll.llm.words import (
    Words,
    flatten_to_bytes,
    group_sums,
    splitmix64,
    lengths_to_offsets,
    string_hashes,
)
from firmroll.operators.skew import skew_join
from firmroll.sources.scratch import materialize, eager_shuffle_cleanup

SPELLING_DIMENSIONS = 16
IDENTITY_DIMENSIONS = 16
# Context vectors are scaled to this norm and rounded to integers, so sums are order-independent.
CONTEXT_LENGTH = 127
# Pooling also measures the similarity between words this many positions apart.
NEIGHBOUR_DISTANCES = (1, 2)
# Added to the word count when averaging, so that short texts do not get extreme feature values.
SHRINKAGE_WORDS = 4
# Bytes of text a task buffers before emitting partial sums, and words per output batch.
BYTES_PER_SUM, WORDS_PER_BATCH = 32 << 20, 16_384
# Longer words are excluded from the lookup table sent to every task.
MAX_COMMON_WORD_BYTES = 32


@dataclass(frozen=True)
class CommonWords:
    """An in-memory lookup table of frequent ``words`` and their ``contexts``, sorted by hash."""

    words: pa.Array
    hashes: np.ndarray
    contexts: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, dimensions: int) -> "CommonWords":
        words, contexts = (rows[name].combine_chunks() for name in ("word", "context"))
        hashes = string_hashes(words)
        order = np.argsort(hashes)
        return cls(
            words.take(order),
            hashes[order],
            unpack_vectors(contexts, dimensions, np.int8)[order],
        )

    def find(
        self, words: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the words found in the table, and their context vectors."""
        indices = np.searchsorted(self.hashes, hashes)
        candidates = self.words.take(
            pa.array(indices, mask=indices == len(self.hashes))
        )
        found = (
            pc.equal(candidates, words).fill_null(False).to_numpy(zero_copy_only=False)
        )
        return found, self.contexts[indices[found]]


@dataclass(frozen=True)
class WordVectors:
    """A ``table`` of ``word``, ``count`` and packed ``context``, plus a frequent-word lookup."""

    table: DataFrame
    common: CommonWords
    dimensions: int

    @classmethod
    def learn(
        cls, docs: DataFrame, dimensions: int = 32, n_common: int = 500_000
    ) -> "WordVectors":
        """Learn context vectors from adjacent words in all texts. Rows are not deduplicated."""

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch["text"][rows]
                for batch in batches
                for rows in slices(batch["text"])
            )
            buffer, n_bytes = [], 0
            for texts in chunks:
                buffer.append(_encode_neighbours(texts))
                n_bytes += texts.nbytes
                if n_bytes >= BYTES_PER_SUM:
                    yield from _sum_neighbour_vectors(buffer, dimensions)
                    buffer, n_bytes = [], 0
            if buffer:
                yield from _sum_neighbour_vectors(buffer, dimensions)

        def normalise(words: pa.Array, sums: np.ndarray) -> dict:
            norms = np.linalg.norm(sums[:, 1:], axis=1, keepdims=True).clip(min=1)
            contexts = packed(np.rint(CONTEXT_LENGTH * sums[:, 1:] / norms))
            return {"word": words, "count": sums[:, 0].copy(), "context": contexts}

        partial_sums = docs.select("text").mapInArrow(
            aggregate_partition, "word string, sums binary"
        )
        schema = "word string, count long, context binary"
        with eager_shuffle_cleanup(docs.sparkSession), limit_arrow_batch_size(
            docs.sparkSession
        ):
            table = materialize(
                sum_vectors(partial_sums, 1 + dimensions, normalise, schema)
            )
        return cls.of(table, dimensions, n_common)

    @classmethod
    def of(cls, table: DataFrame, dimensions: int, n_common: int) -> "WordVectors":
        """Collect up to ``n_common`` frequent words from a table. The limit does not affect results."""
        short_words = table.filter(F.octet_length("word") <= MAX_COMMON_WORD_BYTES)
        short_words = short_words.withColumn("level", F.floor(8 * F.log2("count")))
        histogram = (
            short_words.groupBy("level")
            .count()
            .toArrow()
            .sort_by([("level", "descending")])
        )
        excluded_levels = histogram["level"].to_numpy()[
            np.cumsum(histogram["count"].to_numpy()) > n_common
        ]
        common = short_words.filter(
            F.col("level") > int(excluded_levels.max(initial=-1))
        ).drop("count", "level")
        return cls(table, CommonWords.of(common.toArrow(), dimensions), dimensions)

    @property
    def widths(self) -> np.ndarray:
        """The number of dimensions in each pooled feature group."""
        return np.array(
            [self.dimensions, SPELLING_DIMENSIONS, *[1, 1] * len(NEIGHBOUR_DISTANCES)]
        )

    def pool(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key`` and mean-pooled ``features`` (all zeros if it has no words).

        The features are the mean context vector (unknown words contribute zero), the mean spelling
        vector, and the mean similarities of neighbouring words' spelling and identity vectors.
        """
        summary_udf = text_udf(
            partial(_summarize_texts, common=self.common, dimensions=self.dimensions),
            "n_words long, context binary, surface array<float>, rare array<string>",
        )
        summaries = docs.select(
            row_key().alias("key"), summary_udf("text").alias("sums")
        )
        row_id = F.monotonically_increasing_id().alias("row")
        with limit_arrow_batch_size(docs.sparkSession):
            rows = materialize(summaries.select(row_id, "key", "sums.*"))
        rare_contexts = skew_join(
            rows.select("row", F.explode("rare").alias("word")), self.table, ["word"]
        )
        contexts = sum_vectors(
            rare_contexts.select("row", "context").union(rows.select("row", "context")),
            self.dimensions,
            lambda row, sums: {
                "row": row,
                "contexts": _to_float_lists(sums / CONTEXT_LENGTH),
            },
            "row long, contexts array<float>",
        )
        smoothed_count = F.col("n_words") + SHRINKAGE_WORDS
        means = F.transform(
            F.concat("contexts", "surface"),
            lambda x: (x / smoothed_count).cast("float"),
        )
        # Force a sort-merge join. With a broadcast join, these sums and the caller's next Python
        # step would run in one task, leaving the executor with two Python workers per core.
        return (
            rows.hint("merge")
            .join(contexts, "row")
            .select("key", means.alias("features"))
        )


def get_index_positions(words: pa.Array, dimensions: int) -> np.ndarray:
    """Return the +1 and -1 positions of each word's index vector as a right, then left, neighbour."""
    hash_parts = (
        splitmix64(string_hashes(words)).astype("<u8").view("<u2").reshape(-1, 4)
    )
    return hash_parts.T.copy() % dimensions


def _entries(words: pa.Array) -> pa.Array:
    """Normalise words to table keys: lowercase ASCII letters and strip trailing punctuation."""
    return pc.ascii_rtrim(pc.ascii_lower(words), ".,;:!?")


def _encode_neighbours(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the normalised vocabulary, word codes and a mask of adjacent pairs in the same text."""
    words = Words.of(texts)
    vocabulary, codes = words.encode()
    return _entries(vocabulary), codes.astype(np.int32), np.diff(words.owners()) == 0


def _sum_neighbour_vectors(
    chunks: list[tuple], dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of distinct words, each with its count and summed neighbour index vectors."""
    encoded = pa.concat_arrays([terms for terms, _, _ in chunks]).dictionary_encode()
    words = encoded.dictionary
    term_ids = encoded.indices.to_numpy()
    positions = 1 + get_index_positions(words, dimensions)
    sums = np.zeros((len(words), 1 + dimensions), np.int32)
    for terms, codes, in_same_text in chunks:
        word_ids = term_ids[codes].astype(np.int64)
        term_ids = term_ids[len(terms) :]
        np.add.at(sums.reshape(-1), word_ids * sums.shape[1], np.int32(1))
        left = word_ids[:-1][in_same_text]
        right = word_ids[1:][in_same_text]
        for word, neighbour, plus, minus in (left, right, *positions[:2]), (
            right,
            left,
            *positions[2:],
        ):
            np.add.at(
                sums.reshape(-1), word * sums.shape[1] + plus[neighbour], np.int32(1)
            )
            np.add.at(
                sums.reshape(-1), word * sums.shape[1] + minus[neighbour], np.int32(-1)
            )
    for start in range(0, len(words), WORDS_PER_BATCH):
        rows = slice(start, start + WORDS_PER_BATCH)
        yield pa.record_batch({"word": words[rows], "sums": packed(sums[rows])})


def _summarize_texts(
    texts: pa.Array, common: CommonWords, dimensions: int
) -> pa.StructArray:
    words = Words.of(texts)
    vocabulary, codes = words.encode()
    terms = _entries(vocabulary)
    hashes = string_hashes(terms)
    is_common, common_contexts = common.find(terms, hashes)
    contexts = np.zeros((len(terms), dimensions), np.int8)
    contexts[is_common] = common_contexts
    spellings = _word_shapes(vocabulary)
    identities = _index_vectors(hashes, IDENTITY_DIMENSIONS)
    similarities = (
        _sum_similarities(vectors, codes, words) for vectors in (spellings, identities)
    )
    is_rare = ~is_common[codes]
    rare_offsets = lengths_to_offsets(group_sums(is_rare, words.counts))

    def sum_per_text(vectors: np.ndarray) -> np.ndarray:
        return np.array(
            [group_sums(component[codes], words.counts) for component in vectors]
        )

    fields = {
        "n_words": words.counts,
        "context": packed(sum_per_text(contexts.T.copy()).T),
        "surface": _to_float_lists(
            np.vstack([sum_per_text(spellings), *similarities]).T
        ),
        "rare": pa.ListArray.from_arrays(rare_offsets, terms.take(codes[is_rare])),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _to_float_lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.astype(np.float32).ravel())


def _index_vectors(hashes: np.ndarray, dimensions: int) -> np.ndarray:
    """Return unit vectors of random signs, one column per hash."""
    bits = hashes >> np.arange(64 - dimensions, 64, dtype=np.uint64)[:, None] & 1
    return (2 * bits.astype(np.float32) - 1) / np.float32(np.sqrt(dimensions))


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Embed word shapes, reducing letters to their case and digits to 0 to avoid language bias."""

    def get_char_class(character: str) -> str:
        if character.islower() or not character.isascii():
            return "a"
        return "A" if character.isupper() else "0" if character.isdigit() else character

    char_classes = pa.array([get_char_class(chr(byte)) for byte in range(256)])
    data, offsets = flatten_to_bytes(words)
    data, lengths = data.astype(np.int64), np.diff(offsets)
    byte_vectors = _index_vectors(string_hashes(char_classes), SPELLING_DIMENSIONS)
    return np.array(
        [group_sums(row[data], lengths) / lengths for row in byte_vectors], np.float32
    )


def _sum_similarities(
    vectors: np.ndarray, codes: np.ndarray, words: Words
) -> np.ndarray:
    """Sum the dot products of word pairs per text, for each distance in ``NEIGHBOUR_DISTANCES``."""
    products = np.zeros((len(NEIGHBOUR_DISTANCES), len(codes)), np.float32)
    for component in vectors:
        values = component[codes]
        for product, distance in zip(products, NEIGHBOUR_DISTANCES):
            product[distance:] += values[distance:] * values[:-distance]
    text_indices = words.owners()
    for product, distance in zip(products, NEIGHBOUR_DISTANCES):
        product[distance:] *= text_indices[distance:] == text_indices[:-distance]
    return group_sums(products, words.counts)
