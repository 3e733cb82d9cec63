"""Pack integer vectors into a compact binary column and sum them by key.

Most vectors hold a few small numbers, so each is stored in the narrowest integer type that fits.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from firmroll.operators.skew import repartition_for_fan_out

_WIDTHS = (1, 2, 4, 8)


def packed(vectors: np.ndarray) -> pa.Array:
    """Serialize each row as little-endian bytes; the byte length implies the integer width."""
    limits = [2 ** (8 * width - 1) for width in _WIDTHS[:-1]]
    width_indices = np.searchsorted(limits, np.abs(vectors).max(axis=1), "right")
    parts = []
    for index, width in enumerate(_WIDTHS):
        group = vectors[width_indices == index]
        row_type = pa.binary(vectors.shape[1] * width)
        data = pa.py_buffer(group.astype(f"<i{width}").tobytes())
        parts.append(
            pa.Array.from_buffers(row_type, len(group), [None, data]).cast(pa.binary())
        )
    return pa.concat_arrays(parts).take(
        np.argsort(np.argsort(width_indices, kind="stable"))
    )


def unpack_vectors(
    values: pa.Array, dimensions: int, dtype: type = np.int64
) -> np.ndarray:
    """Deserialize packed vectors into a matrix. ``dtype`` must be wide enough for all values."""
    lengths = pc.binary_length(values).to_numpy()
    vectors = np.zeros((len(values), dimensions), dtype)
    for length in np.unique(lengths).tolist():
        group = values.filter(lengths == length).cast(pa.binary(length))
        numbers = np.frombuffer(
            group.buffers()[1][: len(group) * length], f"<i{length // dimensions}"
        )
        vectors[lengths == length] = numbers.reshape(-1, dimensions)
    return vectors


def sum_vectors(
    df: DataFrame,
    dimensions: int,
    finalize: Callable[[pa.Array, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Sum (key, packed vector) rows by key; ``finalize`` maps keys and sums to output columns.

    Between batches, a task retains only one key's running sum, regardless of that key's row count.
    """

    def sum_by_key(batches: list[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray]:
        keys, vectors = pa.concat_batches(batches).columns
        encoded = keys.dictionary_encode()
        starts = np.flatnonzero(np.diff(encoded.indices.to_numpy(), prepend=-1))
        return encoded.dictionary, np.add.reduceat(
            unpack_vectors(vectors, dimensions), starts
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in filter(len, batches):
            keys, sums = sum_by_key([*carryover, batch])
            carryover = [
                pa.record_batch([keys[-1:], packed(sums[-1:])], schema=batch.schema)
            ]
            yield pa.record_batch(finalize(keys[:-1], sums[:-1]))
        if carryover:
            yield pa.record_batch(finalize(*sum_by_key(carryover)))

    key = df.columns[0]
    return (
        repartition_for_fan_out(df, key)
        .sortWithinPartitions(key)
        .mapInArrow(aggregate_partition, schema)
    )
