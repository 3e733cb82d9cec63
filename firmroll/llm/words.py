"""Tokenize batches of texts into flat arrays, with grouped sums and sliding windows over them."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SPACE = 0x20


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and text offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive groups along the last axis. Empty groups sum to zero."""
    non_empty = lengths > 0
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    sums = np.zeros((*values.shape[:-1], len(lengths)), dtype)
    sums[..., non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], -1, dtype
    )
    return sums


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def window_ranks(codes: np.ndarray, length: int) -> np.ndarray:
    """Rank sliding windows so that two windows share a rank if and only if they are equal.

    Uses prefix doubling: each sort ranks windows up to twice as long by the ranks of their halves.
    """
    ranks, span = codes.astype(np.int64), 1
    while span < length:
        step = min(span, length - span)
        ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)[1]
        span += step
    return ranks


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across tasks."""
    raw = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, raw), np.uint64, len(raw))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


@dataclass(frozen=True)
class Words:
    """Concatenated words of a batch of texts, each followed by a single space.

    ``offsets`` holds the word boundaries in ``data``, and ``counts`` the word count per text.
    """

    data: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        data, text_offsets = flatten_to_bytes(padded)
        keep_mask = (data != SPACE) & ((data < 0x09) | (data > 0x0D))
        starts, ends = find_true_runs(keep_mask)
        keep_mask[ends] = True
        data = data[keep_mask]
        offsets = lengths_to_offsets(ends - starts + 1)
        data[offsets[1:] - 1] = SPACE
        return cls(data, offsets, np.diff(np.searchsorted(starts, text_offsets)))

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def encode(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = strings_from_offsets(self.data, self.offsets).dictionary_encode()
        vocabulary = pc.ascii_rtrim_whitespace(encoded.dictionary)
        return vocabulary, encoded.indices.to_numpy().astype(np.int64)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of each window that fits its text, and the count per text."""
        n_windows = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(lengths_to_offsets(self.counts)[:-1], n_windows), n_windows

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words of each half-open span, joined by single spaces."""
        data = self.data.tobytes()
        bounds = zip(self.offsets[starts].tolist(), (self.offsets[ends] - 1).tolist())
        return [data[low:high] for low, high in bounds]
