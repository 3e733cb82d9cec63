"""Match words by the prefix and suffix around an edit when short grams are not selective enough.

Elongated words such as "nooooo" have the same few grams at every length, and very long words may
share thousands. However, a single edit preserves the prefix before it and the suffix after it (its
flanks), so each word is indexed by these flanks at every possible edit position. Words in the same
posting list differ in one character, so the list size is bounded by the alphabet size and all its
words are within one edit of each other.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.llm.batches import slices, text_udf
from firmroll.llm.variable_grams import Letters
from firmroll.llm.words import splitmix64
from firmroll.operators.skew import repartition_for_fan_out, skew_join
from firmroll.sources.scratch import materialize


def find_pairs_by_flanks(words: DataFrame) -> DataFrame:
    """Return word pairs ``a < b`` at edit distance 1, with their counts ``n_a`` and ``n_b``.

    Expects one row per distinct ``word`` with its count ``n``. Posting lists store ids rather than
    words, so the index size is linear in the number of characters.
    """
    words_with_ids = materialize(
        words.select(F.monotonically_increasing_id().alias("id"), "word", "n")
    )
    entries = repartition_for_fan_out(words_with_ids).mapInArrow(
        _build_index_entries, "flanks long, id long"
    )
    posting_lists = (
        entries.groupBy("flanks")
        .agg(F.collect_set("id").alias("ids"))
        .filter("size(ids) > 1")
    )
    exploded = posting_lists.selectExpr("explode(ids) AS one", "ids")
    pairs = (
        exploded.selectExpr("one", "explode(ids) AS other")
        .filter("one < other")
        .distinct()
    )
    for join_key in ("one", "other"):
        word_lookup = words_with_ids.selectExpr(
            f"id AS {join_key}", f"struct(word, n) AS {join_key}_word"
        )
        pairs = skew_join(pairs, word_lookup, [join_key])
    is_match = text_udf(_is_one_edit_apart, "boolean")(
        "one_word.word", "other_word.word"
    )
    return (
        pairs.filter(is_match)
        .selectExpr(
            "least(one_word, other_word) AS a", "greatest(one_word, other_word) AS b"
        )
        .selectExpr("a.word AS a", "b.word AS b", "a.n AS n_a", "b.n AS n_b")
    )


def flank_hashes(letters: Letters) -> np.ndarray:
    """Return two flank hashes per character: for inserting before it and for substituting it.

    Prefix positions are relative to the start of the word and suffix positions to its end, so
    neither hash depends on what lies between the flanks.
    """
    lengths = np.diff(letters.offsets)
    positions = np.arange(len(letters.codes))
    starts = np.repeat(letters.offsets[:-1], lengths)
    ends = np.repeat(letters.offsets[1:], lengths)

    def compute_prefix_sums(origins: np.ndarray) -> np.ndarray:
        char_hashes = splitmix64(
            ((positions - origins) << 32 | letters.codes).view(np.uint64)
        )
        return np.append(np.uint64(0), np.cumsum(char_hashes))

    left_sums = compute_prefix_sums(starts)
    right_sums = compute_prefix_sums(ends)
    base_hashes = left_sums[:-1] - left_sums[starts] + right_sums[ends]
    return np.stack(
        [base_hashes - right_sums[:-1], base_hashes - right_sums[1:]], axis=1
    )


def _build_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice] for batch in batches for row_slice in slices(batch["word"])
    ):
        letters = Letters.of(chunk["word"], 1)
        ids = np.repeat(chunk["id"].to_numpy(), 2 * np.diff(letters.offsets))
        yield pa.record_batch(
            {"flanks": flank_hashes(letters).ravel().view(np.int64), "id": ids}
        )


def _is_one_edit_apart(*both: pa.Array) -> pa.Array:
    words = pa.concat_arrays(both)
    return pa.array(
        Letters.of(words, 1).one_edit_apart(*np.arange(len(words)).reshape(2, -1))
    )
