"""Exact substring deduplication using super-k-mer partitioning (Li et al., 2013).

A window's minimiser is the smallest hash among its word n-grams, so identical windows have the same
minimiser and adjacent windows usually share one. Each such run of windows is packed into a single
string and shuffled to its minimiser's bucket, where sorting groups identical windows. Hashes are
used only for partitioning; windows are compared word by word.

Minimisers are counted first. Runs whose minimiser occurs in only one document are not sent to a
bucket. Runs with a skewed minimiser are split into windows, each partitioned by its own hash.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from firmroll.errors import ConfigurationError
from firmroll.llm.batches import SLICE_BYTES, slices, text_udf
from firmroll.llm.rows import join_results, row_key, with_struct_fields
from firmroll.llm.words import (
    Words,
    covered,
    lengths_to_offsets,
    string_hashes,
    find_true_runs,
    window_ranks,
)
from firmroll.operators.skew import skew_join
from firmroll.sources.scratch import Scratch, materialize, eager_shuffle_cleanup

# Size limit for a task's cache of emitted strings, which is used to detect later duplicates.
MEMORY_BYTES = 32 << 20
ROWS_PER_BATCH = 10_000
# Odd multiplier (the 64-bit golden ratio constant) for combining word hashes into an n-gram hash.
PHRASE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SPANS = "array<struct<start:int,end:int>>"
SPAN_ROW = pa.schema(dict.fromkeys(["id", "digest", "start", "end"], pa.int64()))
RUN_ROW = pa.schema(
    {
        **dict.fromkeys(["bucket", "id", "digest"], pa.int64()),
        "starts": pa.list_(pa.int64()),
        "n_windows": pa.int64(),
        "crowded": pa.bool_(),
        "packed": pa.binary(),
    }
)


class Run(NamedTuple):
    """Consecutive windows that occur at one or more positions in a document.

    If ``packed`` is None, all of the windows are known duplicates.
    """

    bucket: int
    id: int
    digest: int
    starts: list[int]
    n_windows: int
    crowded: bool
    packed: bytes | None


_DOCUMENT = attrgetter("id", "digest")


def remove_repeats(
    docs: DataFrame,
    window: int = 50,
    minimiser_words: int = 8,
    max_bucket_windows: int = 16_384,
) -> DataFrame:
    """Remove from ``text`` every window of words that also occurs in a document with a smaller id.

    Adds ``n_words`` (the original word count), ``n_removed`` and ``removed`` (zero-based, half-open
    spans of word positions). Windows are matched against the original texts. Retained words keep
    their trailing whitespace.

    Null, empty and short texts have no windows and are unchanged. Rows with the same id are not
    deduplicated against each other, so duplicate rows get identical results. Rows with a null id
    are excluded from matching and left intact. Long texts are not truncated. Empty input gives
    empty output. Other columns are preserved unless their names collide with an output column.

    The last two parameters affect only how the work is distributed.
    """
    if min(window, minimiser_words) < 1:
        raise ConfigurationError("windows and minimisers need at least one word")
    spark = docs.sparkSession
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    with Scratch(spark) as scratch, eager_shuffle_cleanup(spark):
        runs = scratch.materialize(
            _extract_runs(texts, window, min(minimiser_words, window))
        )
        shared_runs = scratch.materialize(_find_shared_runs(runs, max_bucket_windows))
        repeats = materialize(
            _find_repeated_spans(
                _prepare_runs_for_shuffle(texts, shared_runs, window), window
            )
        )
    remove_udf = text_udf(
        _remove_spans, f"text string, n_words long, n_removed long, removed {SPANS}"
    )
    return with_struct_fields(
        join_results(docs, repeats), remove_udf("text", "removed")
    )


def _extract_runs(texts: DataFrame, window: int, minimiser_words: int) -> DataFrame:
    """Return each document's runs of windows that share a minimiser, without their text."""
    kernel = partial(_find_runs, window=window, minimiser_words=minimiser_words)
    find_runs_udf = text_udf(
        kernel, "array<struct<minimiser:long,start:long,n_windows:long>>"
    )
    doc_runs = texts.select(row_key().alias("key"), find_runs_udf("text").alias("runs"))
    return doc_runs.select("key", F.inline("runs"))


def _find_shared_runs(runs: DataFrame, max_bucket_windows: int) -> DataFrame:
    """Collect each document's ``runs`` whose minimiser also occurs in another document."""
    bucket_stats = runs.groupBy("minimiser").agg(
        (F.min("key.id") != F.max("key.id")).alias("shared"),
        (F.sum("n_windows") > max_bucket_windows).alias("crowded"),
    )
    run = F.struct("minimiser", "start", "n_windows", "crowded")
    return (
        skew_join(runs, bucket_stats.where("shared"), ["minimiser"])
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(run)).alias("runs"))
    )


def _prepare_runs_for_shuffle(
    texts: DataFrame, shared_runs: DataFrame, window: int
) -> DataFrame:
    """Pack and bucket the shared runs, omitting the text of duplicates detected map-side."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (batch[rows] for batch in batches for rows in slices(batch["text"]))
        runs = _mark_duplicate_runs(
            run for chunk in chunks for run in _pack_runs(chunk, window)
        )
        return _to_batches(
            _merge_adjacent_repeats(
                _mark_duplicate_runs(_split_skewed_runs(runs, window))
            ),
            RUN_ROW,
        )

    return (
        texts.join(shared_runs, row_key() == F.col("key"))
        # A run's bucket depends on the preceding rows. After executor loss, reducers may fetch
        # output from different attempts of a task, so the input order must be deterministic.
        .sortWithinPartitions("key")
        .select("key.*", "text", "runs")
        .mapInArrow(map_partition, from_arrow_schema(RUN_ROW))
    )


def _find_repeated_spans(bucketed_runs: DataFrame, window: int) -> DataFrame:
    """Return the ``removed`` word spans of each document with duplicates. Spans may overlap."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            run for batch in batches for run in map(Run, *batch.to_pydict().values())
        )
        return _to_batches(
            _to_word_spans(_find_repeats_in_buckets(runs, window), window), SPAN_ROW
        )

    return (
        bucketed_runs.repartition("bucket")
        .sortWithinPartitions("bucket", "id")
        .mapInArrow(reduce_partition, from_arrow_schema(SPAN_ROW))
        .groupBy(F.struct("id", "digest").alias("key"))
        .agg(F.collect_set(F.struct("start", "end")).cast(SPANS).alias("removed"))
    )


def _find_runs(texts: pa.Array, window: int, minimiser_words: int) -> pa.ListArray:
    words = Words.of(texts)
    vocabulary, codes = words.encode()
    hashes = min_hashes = string_hashes(vocabulary)[codes]
    for offset in range(1, minimiser_words):
        min_hashes = min_hashes[:-1] * PHRASE_MULTIPLIER + hashes[offset:]
    span = minimiser_words
    while span < window:
        step = min(span - minimiser_words + 1, window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    windows, n_windows = words.windows(window)
    minimisers = min_hashes[windows].view(np.int64)
    starts = windows - np.repeat(lengths_to_offsets(words.counts)[:-1], n_windows)
    run_offsets = np.flatnonzero((starts == 0) | (minimisers != np.roll(minimisers, 1)))
    fields = [
        minimisers[run_offsets],
        starts[run_offsets],
        np.diff(run_offsets, append=len(windows)),
    ]
    runs = pa.StructArray.from_arrays(fields, ["minimiser", "start", "n_windows"])
    return pa.ListArray.from_arrays(
        np.searchsorted(run_offsets, lengths_to_offsets(n_windows)), runs
    )


def _pack_runs(docs: pa.RecordBatch, window: int) -> Iterator[Run]:
    words = Words.of(docs["text"])
    doc_indices = pc.list_parent_indices(docs["runs"]).to_numpy()
    minimisers, starts, n_windows, is_skewed = map(
        np.asarray, docs["runs"].flatten().flatten()
    )
    word_offsets = lengths_to_offsets(words.counts)[doc_indices] + starts
    packed = words.phrases(word_offsets, word_offsets + n_windows + window - 1)
    ids, digests = (docs[name].to_numpy()[doc_indices] for name in ("id", "digest"))
    fields = (minimisers, ids, digests, starts[:, None], n_windows, is_skewed)
    return map(Run, *(field.tolist() for field in fields), packed)


def _mark_duplicate_runs(runs: Iterable[Run]) -> Iterator[Run]:
    """Mark runs whose text was already seen with a smaller id, so they skip window comparison."""
    min_id_by_text, cached_bytes = {}, 0
    for run in runs:
        if min_id_by_text.get(run.packed, run.id) < run.id:
            run = run._replace(packed=None)
        elif run.packed is not None:
            cached_bytes += len(run.packed)
            if cached_bytes > MEMORY_BYTES:
                min_id_by_text, cached_bytes = {}, 0
            min_id_by_text[run.packed] = run.id
        yield run


def _split_skewed_runs(runs: Iterable[Run], window: int) -> Iterator[Run]:
    """Split each document's skewed runs into their distinct windows."""
    for doc_key, doc_runs in groupby(runs, _DOCUMENT):
        starts_by_window = defaultdict(list)
        for run in doc_runs:
            if run.packed is None or not run.crowded:
                yield run
                continue
            words = run.packed.split(b" ")
            for offset in range(run.n_windows):
                starts_by_window[b" ".join(words[offset : offset + window])].append(
                    run.starts[0] + offset
                )
        for packed, starts in starts_by_window.items():
            yield Run(xxh3_64_intdigest(packed) >> 1, *doc_key, starts, 1, True, packed)


def _merge_adjacent_repeats(runs: Iterable[Run]) -> Iterator[Run]:
    """Merge a document's adjacent duplicate runs, so a fully duplicated document is one row."""
    for (doc_id, digest), doc_runs in groupby(runs, _DOCUMENT):
        spans = []
        for run in doc_runs:
            if run.packed is None:
                spans += [(start, start + run.n_windows) for start in run.starts]
            else:
                yield run
        if spans:
            starts, ends = np.array(spans).T
            for start, end in zip(*find_true_runs(covered(starts, ends, ends.max()))):
                yield Run(doc_id, doc_id, digest, [start], end - start, False, None)


def _find_repeats_in_buckets(runs: Iterable[Run], window: int) -> Iterator[Run]:
    """Yield the runs of duplicate windows. The input must be sorted by bucket and id."""
    buffer, buffered_bytes = [], 0
    for _, bucket in groupby(runs, attrgetter("bucket")):
        for run in _mark_duplicate_runs(bucket):
            if run.packed is None:
                yield run
            # An unmarked single window is a first occurrence, so it need not be buffered.
            elif not run.crowded:
                buffer.append(run)
                buffered_bytes += len(run.packed)
        if buffered_bytes > SLICE_BYTES:
            yield from _find_repeated_windows(buffer, window)
            buffer, buffered_bytes = [], 0
    yield from _find_repeated_windows(buffer, window)


def _find_repeated_windows(runs: list[Run], window: int) -> Iterator[Run]:
    """Yield runs of windows that also occur with a smaller id. Requires complete buckets."""
    words = Words.of(
        pa.array([run.packed for run in runs], pa.binary()).view(pa.string())
    )
    windows, n_windows = words.windows(window)
    ranks = window_ranks(words.encode()[1], window)[windows]
    run_indices = np.repeat(np.arange(len(runs)), n_windows)
    ids = np.array([run.id for run in runs], np.int64)[run_indices]
    min_ids = np.full(len(words.offsets), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, ranks, ids)
    # Pad each run with one empty element so that duplicate spans cannot cross run boundaries.
    run_offsets = lengths_to_offsets(n_windows + 1)
    is_duplicate = np.zeros(run_offsets[-1], bool)
    is_duplicate[np.arange(len(windows)) + run_indices] = min_ids[ranks] < ids
    starts, ends = find_true_runs(is_duplicate)
    run_indices = np.searchsorted(run_offsets, starts, "right") - 1
    for run_index, offset, length in zip(
        run_indices, starts - run_offsets[run_indices], ends - starts
    ):
        run = runs[run_index]
        yield run._replace(
            starts=[run.starts[0] + offset], n_windows=length, packed=None
        )


def _to_word_spans(repeats: Iterable[Run], window: int) -> Iterator[tuple]:
    """Convert runs to word spans, merging overlapping occurrences of the same run."""
    for run in repeats:
        length = run.n_windows + window - 1
        span_start = last_start = min(run.starts)
        for start in sorted(run.starts):
            if start > last_start + length:
                yield run.id, run.digest, span_start, last_start + length
                span_start = start
            last_start = start
        yield run.id, run.digest, span_start, last_start + length


def _to_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk), schema.types)), schema=schema
        )


def _remove_spans(texts: pa.Array, removed: pa.ListArray) -> pa.StructArray:
    output_texts = texts.cast(pa.binary()).to_pylist()
    merged_spans = [[] for _ in range(len(texts))]
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(removed.is_valid()):
        words = re.findall(rb"\S+\s*", output_texts[row])
        is_removed = covered(
            *map(np.asarray, removed[row].values.flatten()), len(words)
        )
        output_texts[row] = b"".join(compress(words, (~is_removed).tolist())).rstrip()
        merged_spans[row], n_removed[row] = (
            list(zip(*find_true_runs(is_removed))),
            is_removed.sum(),
        )
    fields = {
        "text": pa.array(output_texts, pa.binary()).view(pa.string()),
        "n_words": Words.of(texts).counts,
        "n_removed": n_removed,
        "removed": pa.array(merged_spans, removed.type),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
