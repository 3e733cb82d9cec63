"""Word shingle sets and MinHash signatures for a batch of texts.

One-permutation hashing (Li, Owen and Zhang, 2012) hashes each shingle once: the hash selects a bin,
and each bin keeps its minimum. Optimal densification (Shrivastava, 2017) fills an empty bin from
the first non-empty bin in its own random probe sequence, which is the same for all texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from firmroll.llm.words import (
    Words,
    group_sums,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    string_hashes,
)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text, stored contiguously, and the ``sizes`` of the sets.

    ``members`` is sorted and packs the text index in the high 32 bits and the shingle id in the low
    32. Ids are collision-free but local to the batch; ``hashes`` are consistent across tasks.
    """

    members: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, words: Words, length: int) -> "ShingleSets":
        """Build shingle sets. Texts under ``length`` words have one shingle, or none if empty."""
        vocabulary, codes = words.encode()
        n_shingles = np.maximum(words.counts - length + 1, words.counts > 0)
        offsets = lengths_to_offsets(words.counts)
        starts = concat_ranges(offsets[:-1], n_shingles)
        text_ends = np.repeat(offsets[1:], n_shingles)
        word_hashes = np.append(string_hashes(vocabulary), np.uint64(0))
        shingle_ids = codes[starts]
        hashes = splitmix64(word_hashes[shingle_ids])
        for positions in (starts + step for step in range(1, length)):
            word_ids = np.where(
                positions < text_ends,
                codes.take(positions, mode="clip"),
                len(vocabulary),
            )
            hashes = splitmix64(hashes + word_hashes[word_ids])
            shingle_ids = np.unique(shingle_ids << 32 | word_ids, return_inverse=True)[
                1
            ]
        text_indices = np.repeat(np.arange(len(n_shingles)), n_shingles)
        members, first_indices = np.unique(
            text_indices << 32 | shingle_ids, return_index=True
        )
        return cls(
            members,
            hashes[first_indices],
            np.bincount(members >> 32, minlength=len(n_shingles)),
        )

    def overlaps(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the exact intersection size for each pair of text indices in ``a`` and ``b``."""
        a_members = self.members[
            concat_ranges(lengths_to_offsets(self.sizes)[a], self.sizes[a])
        ]
        lookup_keys = a_members + np.repeat((b - a) << 32, self.sizes[a])
        found = (
            self.members.take(np.searchsorted(self.members, lookup_keys), mode="clip")
            == lookup_keys
        )
        return group_sums(found, self.sizes[a])


@dataclass(frozen=True)
class OnePermutation:
    """One-permutation MinHash with precomputed probe sequences for densification.

    ``probes[i]`` is bin i's probe sequence, starting at i. ``turns[j, i]`` is bin j's rank in it.
    """

    probes: np.ndarray
    turns: np.ndarray

    @classmethod
    def with_bins(cls, n_bins: int) -> "OnePermutation":
        sort_keys = splitmix64(np.arange(1, n_bins**2 + 1, dtype=np.uint64)).reshape(
            n_bins, n_bins
        )
        np.fill_diagonal(sort_keys, 0)
        probes = np.argsort(sort_keys)
        dtype = np.min_scalar_type(n_bins)
        return cls(
            probes.astype(dtype), np.ascontiguousarray(np.argsort(probes).T, dtype)
        )

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return one signature per set. The per-bin collision probability is the Jaccard similarity."""
        n_bins = len(self.probes)
        bins = ((sets.hashes >> 32) * n_bins >> 32).astype(np.int64)
        flat_indices = (sets.members >> 32) * n_bins + bins
        min_hashes = np.full((len(sets.sizes), n_bins), np.iinfo(np.uint64).max)
        np.minimum.at(min_hashes.reshape(-1), flat_indices, sets.hashes)
        is_filled = np.zeros(min_hashes.shape, bool)
        is_filled.reshape(-1)[flat_indices] = True
        first_hits = np.empty(min_hashes.shape, np.int64)
        for row, bin_mask in enumerate(is_filled):
            first_hits[row] = self.turns[bin_mask].min(axis=0, initial=n_bins - 1)
        return np.take_along_axis(
            min_hashes, self.probes[np.arange(n_bins), first_hits], axis=1
        )


def band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each signature band to an LSH bucket, seeded by band index to keep bands separate."""
    buckets = np.arange(n_bands, dtype=np.uint64)
    for values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        buckets = splitmix64(splitmix64(buckets) + values)
    return buckets.view(np.int64)
