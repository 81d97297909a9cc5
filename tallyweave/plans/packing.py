"""Reduce shuffle size by packing many narrow rows into a few compressed Parquet blobs.

A row of two words and a count takes several times as many bytes in a shuffle as in a Parquet file.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

_CHUNK_BYTES = 2**26
# Hot values skew their grid cells, especially with narrow bands. Extra cells and a cap on bands compensate.
_CELLS_PER_GROUP, _MAX_BANDS = 4 / 3, 16


def serialize_table(table: pa.Table, **options) -> bytes:
    """Serialize an Arrow table to Parquet bytes, passing ``options`` to the writer."""
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, compression="zstd", write_statistics=False, **options)
    return sink.getvalue().to_pybytes()


def unpack(parcel: pa.BinaryScalar) -> pa.Table:
    """Deserialize a Parquet blob into an Arrow table."""
    return pq.ParquetFile(pa.BufferReader(parcel.as_buffer())).read(use_threads=False)


def rechunk_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate tables into chunks large enough to process efficiently but small enough to fit in memory."""
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def parcels(
    df: DataFrame,
    group: str,
    combine: Callable[[pa.Table], pa.Table] = lambda chunk: chunk,
) -> DataFrame:
    """Serialize the non-group columns into one Parquet blob (``parcel``) per chunk and integer ``group``.

    ``combine`` can pre-aggregate each chunk before it is serialized.
    """
    payload_cols = df.drop(group).columns

    def pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_tables(pa.table(batch) for batch in batches):
            chunk = _cluster_by_column(combine(chunk), payload_cols[0]).sort_by(group)
            for group_id, start, length in zip(
                *np.unique(
                    chunk[group].to_numpy(), return_index=True, return_counts=True
                )
            ):
                # Omit the embedded Arrow schema, which adds significant overhead to a small blob.
                parcel = serialize_table(
                    chunk.select(payload_cols).slice(start, length), store_schema=False
                )
                yield pa.record_batch(
                    {group: pa.array([group_id], pa.int32()), "parcel": [parcel]}
                )

    return df.mapInArrow(pack_groups, f"{group} int, parcel binary")


def count_row_occurrences(df: DataFrame, min_buckets: int) -> DataFrame:
    """Return each distinct row with its ``cnt``. Intended for mostly rare rows with high cardinality in every column.

    Rows are pre-aggregated one chunk at a time to avoid spilling, then summed in at least ``min_buckets`` buckets.
    """
    keys = df.columns

    def sum_counts(table: pa.Table) -> pa.Table:
        group_cols = table.drop_columns("cnt").column_names
        sums = table.group_by(group_cols, use_threads=False).aggregate([("cnt", "sum")])
        return sums.select(group_cols).append_column("cnt", sums["cnt_sum"])

    def merge_partial_counts(group: pa.Table) -> pa.Table:
        acc = []
        for chunk in rechunk_tables(map(unpack, group["parcel"])):
            acc = [sum_counts(pa.concat_tables([*acc, chunk]))]
        return _cluster_by_column(acc[0], keys[0])

    unit_counts = df.withColumn("cnt", lit(1).cast("bigint"))
    packed_counts = parcels(
        unit_counts.withColumn("_share", _grid_cell(keys, min_buckets)),
        "_share",
        sum_counts,
    )
    return packed_counts.groupBy("_share").applyInArrow(
        merge_partial_counts, unit_counts.schema.toNullable()
    )


def _grid_cell(keys: list[str], min_buckets: int) -> Column:
    """Return a row's cell ID for grid partitioning, where each key column is an axis hashed into bands.

    Dictionary encoding stores each distinct value once per blob, which accounts for most of the blob's size.
    Hashing the whole row would send a value to every bucket, whereas a grid confines it to one band. Large
    bucket counts use multiple grids, selected by a hash of the whole row.
    """
    num_cells = min_buckets * _CELLS_PER_GROUP
    num_grids = math.ceil(num_cells / _MAX_BANDS ** len(keys))
    num_bands = math.ceil((num_cells / num_grids) ** (1 / len(keys)))
    hashes = [F.hash(key) for key in keys]
    cell_id = pmod(F.hash(*hashes), lit(num_grids))
    for value_hash in hashes:
        cell_id = cell_id * num_bands + pmod(value_hash, lit(num_bands))
    return cell_id


def _cluster_by_column(table: pa.Table, name: str) -> pa.Table:
    """Reorder rows so that equal values of column ``name`` are adjacent, which greatly improves compression."""
    codes = (
        table[name].combine_chunks().dictionary_encode(null_encoding="encode").indices
    )
    return table.take(np.argsort(codes.to_numpy()))
