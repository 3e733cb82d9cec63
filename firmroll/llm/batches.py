"""Helpers for running vectorized code in Spark tasks on size-bounded batches of text."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.session import override_conf

# Target input size per call, since vectorized code uses many times its input size in memory.
SLICE_BYTES = 1 << 20
# Each Arrow batch sent to Python has several copies in memory outside the executor's heap.
BATCH_BYTES = 3 << 20
# Summed arrays are shuffled in blocks of this many cells, keyed by block index.
BLOCK_CELLS = 1024


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that caps Arrow batches sent to Python at about ``BATCH_BYTES``."""
    return override_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    )


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split rows into slices of at most ``max_bytes`` of text, excluding each slice's first row."""
    return _slice_by_bytes([texts], max_bytes)


def _slice_by_bytes(columns: list[pa.Array], max_bytes: int) -> list[slice]:
    end_offsets = np.cumsum(
        sum(pc.binary_length(texts).fill_null(0).to_numpy() for texts in columns)
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(end_offsets)])
    ]


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` so that no key spans multiple batches."""
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key]
        last_group_start = pc.index(keys, keys[-1]).as_py()
        if last_group_start > 0 or buffered and buffered[-1][key][-1] != keys[0]:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def text_udf(
    kernel: Callable[..., pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``kernel`` to slices of a text column and any others."""

    def apply(*columns: pa.Array) -> pa.Array:
        row_slices = _slice_by_bytes(
            [col for col in columns if col.type == columns[0].type], max_bytes
        )
        return pa.concat_arrays(
            [kernel(*(col[row_slice] for col in columns)) for row_slice in row_slices]
        )

    # Kernels are deterministic; this flag stops Spark re-evaluating them to filter on the result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def sum_arrays(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate all rows into a fixed-shape integer array. The first column must be text.

    ``accumulate(totals, batch)`` adds a slice's contribution in place. Partial sums are shuffled by
    block, so only the final array is collected. Integer sums are independent of partitioning.
    """
    n_blocks = -(-prod(shape) // BLOCK_CELLS)

    def to_batch(blocks: np.ndarray) -> pa.RecordBatch:
        nonzero_ids = np.flatnonzero(blocks.any(axis=1))
        cells = pa.array(
            [blocks[block_id].tobytes() for block_id in nonzero_ids], pa.binary()
        )
        return pa.record_batch({"block": nonzero_ids, "cells": cells})

    def to_array(blocks: np.ndarray) -> np.ndarray:
        return blocks.reshape(-1)[: prod(shape)].reshape(shape)

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        blocks = np.zeros((n_blocks, BLOCK_CELLS), np.int64)
        for batch in batches:
            for block_id, cells in zip(batch["block"].to_numpy(), batch["cells"]):
                blocks[block_id] += np.frombuffer(cells.as_buffer(), np.int64)
        return blocks

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = np.zeros((n_blocks, BLOCK_CELLS), np.int64)
        for batch in batches:
            for row_slice in slices(batch.column(0)):
                accumulate(to_array(blocks), batch[row_slice])
        yield to_batch(blocks)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_batch(sum_blocks(batches))

    schema = "block long, cells binary"
    totals_df = (
        df.mapInArrow(sum_partition, schema)
        .repartition("block")
        .mapInArrow(merge_partials, schema)
    )
    return to_array(sum_blocks(totals_df.toArrow().to_batches()))
