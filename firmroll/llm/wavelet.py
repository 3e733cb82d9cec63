"""A wavelet matrix (Claude and Navarro, 2012) with vectorized rank and select queries.

It stores one bit vector per symbol bit. Between levels the symbols are stably partitioned, zeros
first, so mapping a position to the next level takes one rank query on a bit vector.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from firmroll.llm.words import lengths_to_offsets


@dataclass(frozen=True)
class BitVector:
    """Bits packed into 64-bit words, with the number of set bits before each word."""

    words: np.ndarray
    ones_before: np.ndarray
    n_zeros: int

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitVector":
        packed = np.packbits(bits, bitorder="little")
        words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        ones_before = lengths_to_offsets(np.bitwise_count(words))
        return cls(words, ones_before, len(bits) - ones_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_index = positions >> 6
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self.ones_before[word_index] + np.bitwise_count(
            self.words[word_index] & mask
        )


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of small integers stored as one level per bit, least significant first."""

    levels: Sequence[BitVector]

    @classmethod
    def of(cls, symbols: np.ndarray, n_bits: int) -> "WaveletMatrix":
        levels = []
        for bit in range(n_bits):
            is_set = (symbols & 1 << bit) != 0
            levels.append(BitVector.of(is_set))
            if bit + 1 < n_bits:
                symbols = np.concatenate([symbols[~is_set], symbols[is_set]])
        return cls(levels)

    def rank(self, symbols: Sequence[int], positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of any of ``symbols`` before each position."""
        total = np.zeros(len(positions), np.int64)
        for symbol in symbols:
            # Also track position 0, which maps to the start of the symbol's run.
            mapped = np.append(positions, 0)
            for bit, level in enumerate(self.levels):
                ones = level.rank(mapped)
                mapped = level.n_zeros + ones if symbol >> bit & 1 else mapped - ones
            total += mapped[:-1] - mapped[-1]
        return total

    def select(
        self,
        symbols: Sequence[int],
        counts: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the position just past ``counts`` matches in each span, capped at the span end."""
        target_ranks = self.rank(symbols, starts) + counts
        low = starts
        high = ends
        while np.any(low < high):
            mid = (low + high) // 2
            below_target = (self.rank(symbols, mid) < target_ranks) & (low < high)
            low = np.where(below_target, mid + 1, low)
            high = np.where(below_target, high, mid)
        return low
