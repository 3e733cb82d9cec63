"""Segmentation lattices for splitting words into subword pieces (Kudo, 2018).

Pieces are byte strings in which a space marks the start of a word. Every single byte is a piece,
so every word has at least one segmentation.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from sentencepiece import SentencePieceProcessor

from firmroll.llm.words import covered, flatten_to_bytes, group_sums

# Longer words are processed in chunks of this size to avoid holding all their arcs in memory.
CHUNK_BYTES = 8192


@dataclass(frozen=True)
class Vocabulary:
    """Prior ``probabilities`` of the subword pieces, and a trie for matching them in text.

    ``edges`` is sorted and encodes each edge as ``node_id * 256 + byte``; edge n leads to node
    n + 1. ``piece_at`` maps each node to the piece ending there, or -1. ``longest`` is the maximum
    piece length in bytes.
    """

    probabilities: np.ndarray
    edges: np.ndarray
    piece_at: np.ndarray
    longest: int

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces,
        so they are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            n
            for n in range(len(model))
            if not any(check(n) for check in special_checks)
        ]
        scores = np.array([model.get_score(n) for n in ids])
        if np.all(scores == scores.round()):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (model.id_to_piece(n).replace("▁", " ").encode() for n in ids)
        return cls.of(dict(zip(pieces, np.exp(scores))))

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary with piece ids in byte order. Missing bytes get the minimum weight."""
        valid_weights = {
            piece: w for piece, w in weights.items() if w > 0 and b" " not in piece[1:]
        }
        min_weight = min(valid_weights.values(), default=1.0)
        valid_weights = Counter(
            {bytes([byte]): min_weight for byte in range(256)} | valid_weights
        )
        pieces = sorted(valid_weights)
        prefixes = {piece[:n] for piece in pieces for n in range(len(piece) + 1)}
        nodes = {
            prefix: n for n, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        edges = [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]
        piece_at = np.full(len(nodes), -1)
        piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        probabilities = (
            np.array([valid_weights[piece] for piece in pieces]) / valid_weights.total()
        )
        return cls(probabilities, np.array(edges), piece_at, max(map(len, pieces)))

    def find(self, data: np.ndarray) -> np.ndarray:
        """Return all piece matches in ``data`` as three rows: start, end and piece id."""
        starts = ends = np.arange(len(data))
        nodes = np.zeros_like(starts)
        matches = [np.empty((3, 0), np.int64)]
        while len(starts):
            edge_keys = nodes * 256 + data[ends]
            nodes = np.searchsorted(self.edges, edge_keys, "right")
            ends = ends + 1
            in_trie = self.edges[nodes - 1] == edge_keys
            matched = np.flatnonzero(in_trie & (self.piece_at[nodes] >= 0))
            matches.append(
                np.stack(
                    [starts[matched], ends[matched], self.piece_at[nodes[matched]]]
                )
            )
            active = np.flatnonzero(in_trie & (ends < len(data)))
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]
        return np.concatenate(matches, axis=1)


class Lattice:
    """Lattice for a batch of words, with pieces as weighted arcs between byte positions.

    A cut point is a position that no arc crosses, such as the start of a word. The segments between
    cut points are independent, so the recursion is vectorised across them. A very long word may
    have no cut points and is processed separately in chunks.
    """

    def __init__(
        self, words: pa.Array, vocabulary: Vocabulary, log_probabilities: np.ndarray
    ):
        prefixed = pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        is_long = pc.binary_length(prefixed).fill_null(0).to_numpy() > CHUNK_BYTES
        self._long_words = {
            row: _ChunkedLattice(
                flatten_to_bytes(prefixed[row : row + 1])[0],
                vocabulary,
                log_probabilities,
            )
            for row in np.flatnonzero(is_long)
        }
        data, self._word_offsets = flatten_to_bytes(pc.if_else(is_long, "", prefixed))
        self._starts, self._ends, self._pieces = vocabulary.find(data)
        self._weights = log_probabilities[self._pieces]
        self._cuts = np.flatnonzero(
            ~covered(self._starts + 1, self._ends, len(data) + 1)
        )

    def log_likelihoods(self) -> np.ndarray:
        """Return each word's natural log probability over all segmentations, or 0 for null."""
        _, segment_scores = _forward(
            self._starts, self._ends, self._weights, self._cuts
        )
        totals = group_sums(
            segment_scores, np.diff(np.searchsorted(self._cuts, self._word_offsets))
        )
        for row, lattice in self._long_words.items():
            totals[row] = lattice.log_likelihood()
        return totals

    def expected_uses(self, word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return piece ids, which may repeat, and their expected counts given ``word_counts``."""
        starts = self._starts
        ends = self._ends
        weights = self._weights
        cuts = self._cuts
        log_alpha, segment_scores = _forward(starts, ends, weights, cuts)
        log_beta, _ = _forward(
            cuts[-1] - ends, cuts[-1] - starts, weights, cuts[-1] - cuts[::-1]
        )
        posteriors = np.exp(
            log_alpha
            + weights
            + log_beta
            - np.repeat(segment_scores, np.diff(cuts))[starts]
        )
        pieces = [self._pieces]
        expected_counts = [
            posteriors * np.repeat(word_counts, np.diff(self._word_offsets))[starts]
        ]
        for row, lattice in self._long_words.items():
            expected_counts.append(word_counts[row] * lattice.expected_uses())
            pieces.append(np.arange(len(expected_counts[-1])))
        return np.concatenate(pieces), np.concatenate(expected_counts)


class _ChunkedLattice:
    """Lattice for a single long word, processed one chunk at a time.

    No arc is longer than the longest piece, so a chunk depends on earlier chunks only through a
    boundary state: the forward values of the preceding ``vocabulary.longest`` positions.
    """

    def __init__(
        self, data: np.ndarray, vocabulary: Vocabulary, log_probabilities: np.ndarray
    ):
        self._data = data
        self._vocabulary = vocabulary
        self._reach = vocabulary.longest
        self._log_probabilities = log_probabilities
        self._chunks = range(0, len(data), CHUNK_BYTES)

    def log_likelihood(self) -> float:
        return self._boundaries()[-1][-1]

    def expected_uses(self) -> np.ndarray:
        """Return expected piece counts by propagating node posteriors backward along the arcs."""
        expected_counts = np.zeros(len(self._log_probabilities))
        carry = np.eye(self._reach)[-1]
        for chunk_start, boundary in reversed(
            list(zip(self._chunks, self._boundaries()))
        ):
            pieces, weights = self._arcs(chunk_start)
            log_alpha = self._advance(boundary, weights)
            source_log_alpha = sliding_window_view(log_alpha[:-1], self._reach)
            arc_probs = np.exp(
                source_log_alpha + weights - log_alpha[self._reach :, None]
            )
            arc_probs /= arc_probs.sum(axis=1, keepdims=True)
            node_posteriors = np.concatenate([np.zeros(len(arc_probs)), carry])
            for pos in reversed(range(len(arc_probs))):
                node_posteriors[pos : pos + self._reach] += (
                    node_posteriors[pos + self._reach] * arc_probs[pos]
                )
            arc_posteriors = arc_probs * node_posteriors[self._reach :, None]
            np.add.at(expected_counts, pieces[pieces >= 0], arc_posteriors[pieces >= 0])
            carry = node_posteriors[: self._reach]
        return expected_counts

    def _boundaries(self) -> list[np.ndarray]:
        """Return the boundary state before each chunk and after the last one."""
        boundaries = [np.append(np.full(self._reach - 1, -np.inf), 0.0)]
        for chunk_start in self._chunks:
            log_alpha = self._advance(boundaries[-1], self._arcs(chunk_start)[1])
            boundaries.append(log_alpha[-self._reach :].copy())
        return boundaries

    def _arcs(self, chunk_start: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and weights of the pieces ending at each byte of a chunk.

        Pieces are ordered longest first, with id -1 where there is no match.
        """
        scan_start = max(chunk_start - self._reach + 1, 0)
        chunk_end = min(chunk_start + CHUNK_BYTES, len(self._data))
        starts, ends, matched_ids = self._vocabulary.find(
            self._data[scan_start:chunk_end]
        )
        pieces = np.full((chunk_end - scan_start, self._reach), -1)
        pieces[ends - 1, self._reach - (ends - starts)] = matched_ids
        pieces = pieces[chunk_start - scan_start :]
        return pieces, np.where(pieces >= 0, self._log_probabilities[pieces], -np.inf)

    def _advance(self, boundary: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return ``boundary`` followed by the forward log probability of each chunk position."""
        log_alpha = np.append(boundary, np.empty(len(weights)))
        logsumexp = np.logaddexp.reduce
        for end, arc_weights in enumerate(weights, self._reach):
            log_alpha[end] = logsumexp(log_alpha[end - self._reach : end] + arc_weights)
        return log_alpha


def _forward(
    starts: np.ndarray, ends: np.ndarray, weights: np.ndarray, cuts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return forward log probabilities from the previous cut point to each arc, and per segment."""
    segment_starts = np.repeat(cuts[:-1], np.diff(cuts))[starts]
    # No arc ends at position 0, so it can serve as the start node of every segment.
    sources = np.where(starts == segment_starts, 0, starts)
    log_alpha = np.full(cuts[-1] + 1, -np.inf)
    log_alpha[0] = 0
    depths = ends - segment_starts
    order = np.argsort(
        depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
    )
    for arcs in np.split(order, np.cumsum(np.bincount(depths))):
        np.logaddexp.at(log_alpha, ends[arcs], log_alpha[sources[arcs]] + weights[arcs])
    return log_alpha[sources], log_alpha[cuts[1:]]
