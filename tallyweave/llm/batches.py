"""Feeding the NumPy code that runs inside tasks with pieces of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Batches = Iterable[pa.RecordBatch]

# The working arrays for this much text take a few tens of megabytes.
CHUNK_BYTES = 2**20
_MAX_BATCH_ROWS = 1_000


def runs(keys: np.ndarray) -> Iterator[slice]:
    """The stretches of equal neighbours in ``keys``."""
    bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return (slice(start, stop) for start, stop in pairwise(bounds) if stop > start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, end to end."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def iter_text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Stretches of whole texts that have about ``limit`` bytes, or more where a single text is longer."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return runs((np.cumsum(sizes) - sizes) // limit)


def rebatch_by_text_size(
    batches: Batches, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches that have about ``limit`` bytes in their column ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], limit)
    )


def rows_of(batches: Batches) -> Iterator[dict]:
    """The rows one by one. Only a few at a time are Python objects."""
    for batch in batches:
        for start in range(0, len(batch), _MAX_BATCH_ROWS):
            yield from batch.slice(start, _MAX_BATCH_ROWS).to_pylist()


def batch_rows_by_size(
    rows: Iterable[dict], schema: pa.Schema, bulk: str
) -> Iterator[pa.RecordBatch]:
    """Gather rows into batches that are bounded both in rows and in the size of the column ``bulk``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[bulk])
        if size >= CHUNK_BYTES or len(held) >= _MAX_BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def map_sorted_groups(
    df: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    *order_by: str,
) -> DataFrame:
    """Apply ``function`` to batches that are sorted by the 64-bit ``key`` and hold whole groups of it.

    Unlike ``applyInArrow``, this passes thousands of small groups in one call. The caller bounds the groups.
    """
    ordered = df.repartition(key).sortWithinPartitions(key, *order_by)
    return ordered.mapInArrow(
        lambda batches: map(function, _align_batches_to_groups(batches, key)), schema
    )


def _align_batches_to_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    unfinished = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_group := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*unfinished, batch[:last_group]])
            unfinished = []
        unfinished.append(batch[last_group:])
    if unfinished:
        yield pa.concat_batches(unfinished)


def pack_rows(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """One binary value per row of a matrix, or per stretch between ``offsets``. These travel faster than arrays."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_rows(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a binary or string column without nulls, end to end, and the offsets between its rows."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize
