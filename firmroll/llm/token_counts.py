"""Token counting with a cache keyed by content digest, so that no text is encoded twice.

The cache is a Parquet table of ``tokenizer_digest``, ``content_digest`` and ``n_tokens``. Documents
are joined to it by digest. For each cache miss, one document is encoded and its count is appended.
"""

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from firmroll.errors import ConfigurationError
from firmroll.llm.batches import slices
from firmroll.llm.rows import join_results
from firmroll.llm.words import SPACE, flatten_to_bytes, group_sums, strings_from_offsets
from firmroll.sources.files import HadoopFileSystem
from firmroll.sources.scratch import materialize, eager_shuffle_cleanup
from firmroll.sources.tables import empty_table

CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_digest string"
LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
# Only the distinct words of a slice are encoded, so larger slices save more work.
WORD_SLICE_BYTES = 16 << 20
# Encodings use hundreds of bytes per token, so limit the input size of each call.
ENCODE_BYTES = 128 << 10

Model = Tokenizer | SentencePieceProcessor


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, which only needs to exist on the driver."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        if Path(path).suffix not in LIBRARIES:
            raise ConfigurationError(
                f"{path} is neither a .json nor a .model tokenizer"
            )
        return cls(LIBRARIES[Path(path).suffix], Path(path).read_bytes())

    def digest(self) -> str:
        """Hash the file and library version, so that changing either invalidates cached counts."""
        library_version = f"{self.library} {version(self.library)}\n"
        return sha256(library_version.encode() + self.content).hexdigest()

    def load(self) -> Model:
        """Load the tokenizer with truncation and padding disabled."""
        if self.library == "sentencepiece":
            return SentencePieceProcessor(model_proto=self.content)
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def counter(self) -> Callable[[Model, pa.Array], np.ndarray]:
        """Return the cheapest function that gives exact per-text counts for this tokenizer."""
        by_word = self.library == "tokenizers" and _splits_on_spaces(
            json.loads(self.content)
        )
        return _encoded_lengths_by_word if by_word else _encoded_lengths


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    """Replace ``text`` with its ``content_digest``, its UTF-8 ``n_bytes`` and its ``n_tokens``.

    Null is treated as an empty string, and both have zero tokens. No other normalisation is
    applied, since it could alter the count. Long texts are not truncated, and identical texts are
    encoded once. Ids do not affect the result and may be null or duplicated. Empty input gives
    empty output. Other columns are preserved unless their names collide with an output column.
    ``cache_dir`` is created if it is missing and is append-only.
    """
    spark = docs.sparkSession
    tokenizer_digest = tokenizer.digest()
    content = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(content, 256))
    id_hash = F.xxhash64("doc_id")
    content_cols = {
        "content_digest": digest,
        "n_bytes": F.octet_length(content).cast("long"),
    }
    hashed_docs = materialize(docs.withColumns(content_cols).drop("text"))
    # Pick one document per cache miss. Its id hash salts the join below, avoiding skew from
    # heavily duplicated texts.
    misses = materialize(
        hashed_docs.groupBy("content_digest")
        .agg(F.min(id_hash).alias("holder"))
        .join(
            _read_cached_counts(spark, cache_dir, tokenizer_digest),
            "content_digest",
            "left_anti",
        )
    )
    if not misses.isEmpty():
        texts = docs.select(
            "text", digest.alias("content_digest"), id_hash.alias("holder")
        )
        uncached = texts.join(misses, misses.columns, "left_semi").dropDuplicates(
            misses.columns
        )
        partition_value = F.lit(tokenizer_digest)
        with eager_shuffle_cleanup(spark):
            entries = _compute_token_counts(uncached, tokenizer).withColumn(
                "tokenizer_digest", partition_value
            )
            entries.write.mode("append").partitionBy("tokenizer_digest").parquet(
                cache_dir
            )
    # Deduplicate the entries, since concurrent runs may have appended the same digest.
    cached = _read_cached_counts(spark, cache_dir, tokenizer_digest).groupBy(
        F.col("content_digest").alias("key")
    )
    return join_results(
        hashed_docs,
        cached.agg(F.min("n_tokens").alias("n_tokens")),
        F.col("content_digest"),
    )


def _read_cached_counts(
    spark: SparkSession, cache_dir: str, tokenizer_digest: str
) -> DataFrame:
    if not HadoopFileSystem(spark, cache_dir).exists(cache_dir):
        return empty_table(spark, CACHE_SCHEMA)
    entries = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    return entries.filter(F.col("tokenizer_digest") == tokenizer_digest)


def _compute_token_counts(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    # Broadcast the tokenizer so each worker deserializes it once. Every new instance, and every
    # thread it starts, would leak a cache that the library never frees.
    model = texts.sparkSession.sparkContext.broadcast(tokenizer.load())
    count_fn = tokenizer.counter()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            n_tokens = count_fn(model.value, batch["text"].fill_null(""))
            yield pa.record_batch(
                {"content_digest": batch["content_digest"], "n_tokens": n_tokens}
            )

    return texts.mapInArrow(encode_batches, "content_digest binary, n_tokens long")


def _encoded_lengths(model: Model, texts: pa.Array) -> np.ndarray:
    if isinstance(model, Tokenizer):
        encode = partial(model.encode_batch_fast, add_special_tokens=False)
    else:
        encode = partial(model.encode, num_threads=1)
    encoded = (encode(texts[rows].to_pylist()) for rows in slices(texts, ENCODE_BYTES))
    return np.fromiter(
        (len(tokens) for chunk in encoded for tokens in chunk), np.int64, len(texts)
    )


def _splits_on_spaces(config: dict) -> bool:
    """Return whether a space before a word always starts a new token, regardless of context."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config.get("added_tokens", [])
        )
    )


def _encoded_lengths_by_word(model: Model, texts: pa.Array) -> np.ndarray:
    """Count tokens by encoding each distinct word once per slice.

    Equivalent to ``_encoded_lengths`` for tokenizers that satisfy ``_splits_on_spaces``.
    """
    counts = []
    for rows in slices(texts, WORD_SLICE_BYTES):
        data, text_offsets = flatten_to_bytes(texts[rows])
        # Match only bytes that cannot start a UTF-8 whitespace character.
        next_byte = data[1:]
        is_non_space = (
            (next_byte > SPACE)
            & (next_byte != 0xC2)
            & ((next_byte < 0xE1) | (next_byte > 0xE3))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(next_byte)] = (data[:-1] == SPACE) & is_non_space
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = strings_from_offsets(data, word_offsets).dictionary_encode()
        lengths = _encoded_lengths(model, words.dictionary)[words.indices.to_numpy()]
        counts.append(
            group_sums(lengths, np.diff(np.searchsorted(word_offsets, text_offsets)))
        )
    return np.concatenate(counts)
