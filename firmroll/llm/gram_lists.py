"""Find all word pairs at edit distance 1 by merging posting lists of variable-length grams.

Uses prefix filtering: if an edit can destroy at most b of a word's grams, the word shares one of
its first b + 1 grams with every match, so only those are indexed. An entry for the third gram
assumes the first two were destroyed, which reduces the remaining mismatch budget and narrows the
edit position. Long lists are intersected in the same way with the lists of their words' next grams,
until they are short or the words run out of grams. Only then are candidates verified character by
character.

Lists that fit in a task are merged locally; larger ones first go through more distributed rounds.
Words in lists that remain too long are marked unsettled and fall back to exact flank matching.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firmroll.llm.batches import slices, rebatch_by_key
from firmroll.llm.flanks import find_pairs_by_flanks
from firmroll.llm.variable_grams import GramDictionary, Grams, Letters
from firmroll.llm.words import splitmix64
from firmroll.operators.keyed import union_all
from firmroll.operators.skew import repartition_for_fan_out, split_large_groups
from firmroll.sources.scratch import materialize

# Up to this list size, pairwise comparison is cheaper than another intersection.
SHORT_LIST = 8
# Maximum intersection rounds per list, applied separately to the distributed and local phases.
MAX_STEPS = 16
# Maximum list size for pairwise comparison after the final intersection.
LAST_LIST = 64
# Sentinel match index for an unsettled word, which needs the flank matching fallback.
UNSETTLED = -1
# Sentinel cursor for an entry whose word has no grams left.
_ENDED = -1


class Entries(NamedTuple):
    """Posting list entries, keyed by ``merged``: the hash of the grams shared by a list's words.

    ``cursor`` points to the word's next gram. ``spare`` is the remaining mismatch budget: how many
    more grams may be destroyed by an edit between positions ``low`` and ``high``.
    """

    word: np.ndarray
    merged: np.ndarray
    cursor: np.ndarray
    spare: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def unmerged(cls, grams: Grams) -> "Entries":
        """Create the initial entries, with all words in a single posting list."""
        zeros = np.zeros_like(grams.bounds)
        max_positions = zeros + np.iinfo(np.int64).max
        return cls(
            np.arange(len(zeros)), zeros, zeros, grams.bounds, zeros, max_positions
        )

    def only(self, selector: np.ndarray) -> "Entries":
        return Entries(*(field[selector] for field in self))

    def intersected(self, grams: Grams) -> "Entries":
        """Expand each entry into one per gram that could be the next it shares with a match."""
        pending, results = self, [self.only(slice(0))]
        while len(pending.word):
            gram_idx = grams.offsets[pending.word] + pending.cursor
            has_gram = gram_idx < grams.offsets[pending.word + 1]
            exhausted = pending.only(~has_gram)._also(0)
            results.append(
                exhausted._replace(cursor=np.full_like(exhausted.cursor, _ENDED))
            )

            pending = pending.only(has_gram)
            gram_idx = gram_idx[has_gram]
            pending = pending._replace(cursor=pending.cursor + 1)
            low = pending.low
            high = pending.high
            first = grams.first[gram_idx]
            last = grams.last[gram_idx]
            matched = pending._also(grams.hashes[gram_idx])._replace(
                low=np.where((first <= low) & (low <= last), last + 1, low),
                high=np.where((first <= high) & (high <= last), first - 1, high),
            )
            results.append(matched.only(matched.low <= matched.high))
            mismatched = pending._replace(
                spare=pending.spare - 1,
                low=np.maximum(low, first),
                high=np.minimum(high, last),
            )
            pending = mismatched.only(
                (mismatched.spare >= 0) & (mismatched.low <= mismatched.high)
            )
        return Entries(*map(np.concatenate, zip(*results)))

    def _also(self, gram_hash: np.ndarray | int) -> "Entries":
        return self._replace(
            merged=splitmix64(self.merged.view(np.uint64) + 1).view(np.int64)
            ^ gram_hash
        )


_STATE = Entries._fields[1:]
_ENTRIES = "word string, n long, " + ", ".join(f"{name} long" for name in _STATE)
_PAIRS = "a string, b string, n_a long, n_b long"


def find_near_pairs(
    words: DataFrame, dictionary: GramDictionary, max_list_size: int
) -> DataFrame:
    """Return word pairs ``a < b`` at edit distance 1, with their counts ``n_a`` and ``n_b``.

    Expects one row per distinct ``word`` with its count ``n``.
    """
    entries, unsettled_dfs = _build_posting_lists(words, dictionary, max_list_size)
    posting_lists = repartition_for_fan_out(entries, "merged").sortWithinPartitions(
        "merged"
    )
    merge_partition = partial(_merge_rows, dictionary=dictionary)
    results = materialize(posting_lists.mapInArrow(merge_partition, _PAIRS))
    unsettled_dfs.append(
        results.filter("b IS NULL").selectExpr("a AS word", "n_a AS n")
    )
    pairs = results.filter("b IS NOT NULL")
    fallback_words = union_all(unsettled_dfs)
    if not fallback_words.isEmpty():
        pairs = pairs.union(
            materialize(find_pairs_by_flanks(fallback_words.distinct()))
        )
    return pairs.distinct()


def _build_posting_lists(
    words: DataFrame, dictionary: GramDictionary, max_list_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the entries of lists that fit in a task and the words of lists that stay oversized."""
    intersect_partition = partial(_intersect_rows, dictionary=dictionary)
    bounded_dfs = []
    unsettled_dfs = []
    oversized = words.select("word", "n")
    for _ in range(MAX_STEPS):
        entries = materialize(oversized.mapInArrow(intersect_partition, _ENTRIES))
        bounded, oversized = split_large_groups(entries, ["merged"], max_list_size)
        bounded_dfs.append(bounded)
        if oversized is None:
            return union_all(bounded_dfs), unsettled_dfs
        unsettled_dfs.append(oversized.filter(f"cursor = {_ENDED}").select("word", "n"))
        oversized = oversized.filter(f"cursor != {_ENDED}")
    return union_all(bounded_dfs), [*unsettled_dfs, oversized.select("word", "n")]


def generate_candidate_pairs(
    entries: Entries, grams: Grams
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge complete lists and yield candidate pairs in batches no larger than the entry count."""
    for steps_left in range(MAX_STEPS, -1, -1):
        entries = entries.only(np.argsort(entries.merged))
        _, sizes = np.unique(entries.merged, return_counts=True)
        is_last = (entries.cursor == _ENDED) | (steps_left == 0)
        is_short = np.repeat(sizes, sizes) <= np.where(is_last, LAST_LIST, SHORT_LIST)
        yield from _generate_pairs_within_lists(
            entries.merged[is_short], entries.word[is_short]
        )
        unsettled = np.unique(entries.word[is_last & ~is_short])
        yield unsettled, np.full_like(unsettled, UNSETTLED)
        entries = entries.only(~is_last & ~is_short).intersected(grams)


def _generate_pairs_within_lists(
    merged: np.ndarray, word_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    indices = np.arange(len(word_ids))
    for offset in count(1):
        indices = indices[indices + offset < len(word_ids)]
        indices = indices[merged[indices] == merged[indices + offset]]
        if not len(indices):
            return
        yield word_ids[indices], word_ids[indices + offset]


def _entries(rows: pa.RecordBatch, word_ids: np.ndarray) -> Entries:
    return Entries(word_ids, *(rows[name].to_numpy() for name in _STATE))


def _intersect_rows(
    batches: Iterator[pa.RecordBatch], dictionary: GramDictionary
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice] for batch in batches for row_slice in slices(batch["word"])
    ):
        grams = dictionary.decompose(rows["word"])
        has_state = "merged" in rows.schema.names
        entries = (
            _entries(rows, np.arange(len(rows)))
            if has_state
            else Entries.unmerged(grams)
        )
        word_ids, *state = entries.intersected(grams)
        columns = [rows["word"].take(word_ids), rows["n"].take(word_ids), *state]
        yield pa.record_batch(columns, ["word", "n", *_STATE])


def _merge_rows(
    batches: Iterator[pa.RecordBatch], dictionary: GramDictionary
) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_key(batches, "merged"):
        rows = rows.sort_by("word")
        encoded = rows["word"].dictionary_encode()
        words, word_ids = encoded.dictionary, encoded.indices.to_numpy().astype(
            np.int64
        )
        counts = rows["n"].take(np.unique(word_ids, return_index=True)[1])
        a, b = _verify_candidates(
            generate_candidate_pairs(
                _entries(rows, word_ids), dictionary.decompose(words)
            ),
            words,
        )
        pair_indices = a, pa.array(b, mask=b == UNSETTLED)
        columns = [
            values.take(indices)
            for values in (words, counts)
            for indices in pair_indices
        ]
        yield pa.record_batch(columns, ["a", "b", "n_a", "n_b"])


def _verify_candidates(
    candidates: Iterator[tuple[np.ndarray, np.ndarray]], words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and verify candidates; return pairs at edit distance 1 and unsettled words."""
    letters = Letters.of(words, 1)
    packed_pairs = []
    unsettled = []
    lengths = np.diff(letters.offsets)
    for a, b in candidates:
        unsettled.append(a[b == UNSETTLED])
        is_eligible = (
            (b != UNSETTLED) & (a != b) & (np.abs(lengths[a] - lengths[b]) <= 1)
        )
        packed_pairs.append(
            np.minimum(a, b)[is_eligible] << 32 | np.maximum(a, b)[is_eligible]
        )
    a, b = np.divmod(np.unique(np.concatenate(packed_pairs)), 1 << 32)
    is_match = letters.one_edit_apart(a, b)
    unsettled = np.concatenate(unsettled)
    return np.append(a[is_match], unsettled), np.append(
        b[is_match], np.full_like(unsettled, UNSETTLED)
    )
