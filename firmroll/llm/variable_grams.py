"""Variable-length grams (Li, Wang and Yang, 2007) and the effect of a single edit on them.

Frequent grams would produce long inverted lists, so they are replaced by longer ones. The
dictionary is a trie of all substrings, pruned at infrequent nodes: a substring is a gram if it is
infrequent or has the maximum length, and all its shorter substrings are frequent. This depends
only on the substring itself, so an edit affects exactly the grams that overlap it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.llm.batches import slices
from firmroll.llm.words import (
    flatten_to_bytes,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)

# Padding, so that a word's first and last characters appear in as many grams as the others.
BEFORE, AFTER = "\x02", "\x03"
# Approximate number of characters per chunk when comparing word pairs.
COMPARED_LETTERS = 1 << 20


@dataclass(frozen=True)
class Letters:
    """Concatenated code points of padded words, with word boundaries in ``offsets``."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, padding: int) -> "Letters":
        parts = BEFORE * padding, words.cast(pa.string()), AFTER * padding
        padded = pc.binary_join_element_wise(*parts, "")
        codes = np.frombuffer(
            flatten_to_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        return cls(codes, lengths_to_offsets(pc.utf8_length(padded).to_numpy()))

    def substrings(
        self, lengths: range
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each length, the substring hash at every position and a fits-in-word mask."""
        remaining = np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.codes)
        )
        hashes = np.zeros(len(self.codes), np.uint64)
        for length in range(1, lengths.stop):
            hashes = splitmix64(hashes + np.roll(self.codes, 1 - length))
            if length in lengths:
                yield length, hashes.view(np.int64), remaining >= length

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Check pairs of distinct words for edit distance 1 by their common prefix and suffix."""
        chunk_ids = np.cumsum(np.diff(self.offsets)[a]) // COMPARED_LETTERS
        splits = np.flatnonzero(np.diff(chunk_ids)) + 1
        return np.concatenate(
            list(map(self._compare, np.split(a, splits), np.split(b, splits)))
        )

    def _compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lengths = np.diff(self.offsets)
        min_len = np.minimum(lengths[a], lengths[b])
        max_len = np.maximum(lengths[a], lengths[b])
        steps = concat_ranges(np.zeros_like(min_len), min_len)
        pair_starts = lengths_to_offsets(min_len)[:-1]

        def count_matching_chars(origins: np.ndarray, direction: int) -> np.ndarray:
            pos_a, pos_b = (
                np.repeat(origins[word], min_len) + direction * steps for word in (a, b)
            )
            mismatches = np.where(
                self.codes[pos_a] != self.codes[pos_b], steps, len(self.codes)
            )
            return np.minimum(np.minimum.reduceat(mismatches, pair_starts), min_len)

        n_matching = count_matching_chars(self.offsets[:-1], 1) + count_matching_chars(
            self.offsets[1:] - 1, -1
        )
        return (max_len - min_len <= 1) & (n_matching >= max_len - 1)


@dataclass(frozen=True)
class Grams:
    """Concatenated grams of several words, each word's sorted in a global order, rarest first.

    An insertion before character i has edit position 2i; substituting or deleting that character
    has position 2i + 1. An edit affects the grams with ``first <= position <= last``. ``bounds``
    holds each word's maximum number of grams affected by one edit, so a word one edit away is
    missing at most that many of its grams.
    """

    hashes: np.ndarray
    first: np.ndarray
    last: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class GramDictionary:
    """The sorted hashes of the ``frequent`` substrings of the allowed lengths, and their counts."""

    lengths: range
    frequent: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(
        cls, words: DataFrame, lengths: range, frequent_share: float
    ) -> "GramDictionary":
        """Build the dictionary from substring counts over the ``word`` column.

        A substring is frequent if it starts at more than ``frequent_share`` of all character
        positions, so fewer than ``1 / frequent_share`` substrings per length are collected to the
        driver, regardless of input size.
        """
        padding = lengths[-1] - 1

        def count_substrings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for column in (batch["word"] for batch in batches):
                for letters in (
                    Letters.of(column[rows], padding) for rows in slices(column)
                ):
                    valid_hashes = [
                        hashes[fits] for _, hashes, fits in letters.substrings(lengths)
                    ]
                    totals = np.unique(np.concatenate(valid_hashes), return_counts=True)
                    yield pa.record_batch(list(totals), ["gram", "n"])

        n_letters = words.agg(F.sum(F.length("word") + 2 * padding)).first()[0] or 0
        partial_counts = words.select("word").mapInArrow(
            count_substrings, "gram long, n long"
        )
        totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n"))
        table = (
            totals.filter(F.col("n") > frequent_share * n_letters)
            .toArrow()
            .sort_by("gram")
        )
        return cls(lengths, table["gram"].to_numpy(), table["n"].to_numpy())

    def decompose(self, words: pa.Array) -> Grams:
        letters = Letters.of(words, self.lengths[-1] - 1)
        frequent_hashes = pa.array(self.frequent)
        counts = np.append(self.counts, 0)
        eligible, grams_by_length = True, []
        for length, hashes, fits in letters.substrings(self.lengths):
            count = counts[
                pc.index_in(hashes, frequent_hashes).fill_null(-1).to_numpy()
            ]
            starts = np.flatnonzero(
                fits & eligible & ((count == 0) | (length == self.lengths[-1]))
            )
            grams_by_length.append(
                np.stack([starts, starts + length, hashes[starts], count[starts]])
            )
            eligible = (count > 0) & np.roll(count > 0, -1)
        starts, ends, hashes, count = np.concatenate(grams_by_length, axis=1)

        size = len(letters.codes) + 1
        coverage = np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        word_ids = np.repeat(np.arange(len(words)), np.diff(letters.offsets))[starts]
        order = np.lexsort((hashes, count, word_ids))
        word_starts = letters.offsets[word_ids]
        return Grams(
            hashes[order],
            2 * (starts - word_starts)[order] + 1,
            2 * (ends - word_starts)[order] - 1,
            lengths_to_offsets(np.bincount(word_ids, minlength=len(words))),
            np.maximum.reduceat(coverage, letters.offsets[:-1]),
        )
