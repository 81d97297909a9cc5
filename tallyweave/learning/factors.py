"""Distributed linear algebra on DataFrames, so that models need not fit on a single machine.

A factor is a tall-and-skinny matrix stored as a DataFrame with a key and a ``vector`` column. Only width x width
matrices are collected to the driver or sent to tasks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a pseudorandom value in [0, 1) that is independent of partitioning."""
    return shiftrightunsigned(xxhash64(*cols), 11) / 2**53


def random_vector(
    key: str, width: int, seed: int, transform: Callable[[Column], Column]
) -> Column:
    """Build a ``vector`` column by applying ``transform`` to deterministic uniform samples."""
    indices = sequence(lit(1), lit(width))
    return F.transform(
        indices, lambda i: transform(deterministic_uniform(key, i, lit(seed)))
    ).alias("vector")


def column_sums(factor: DataFrame, width: int, power: int = 1) -> list[float]:
    """Return the element-wise sum of the vectors after raising each entry to ``power``."""
    return list(
        factor.agg(
            *(zeroifnull(F.sum(col("vector")[i] ** power)) for i in range(width))
        ).first()
    )


def gram(factor: DataFrame, width: int) -> np.ndarray:
    """Compute the Gram matrix X^T X of a factor X."""

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (as_matrix(batch["vector"]) for batch in batches):
            yield pa.record_batch(
                {"cell": np.arange(width * width), "value": (block.T @ block).ravel()}
            )

    partial_grams = factor.select("vector").mapInArrow(
        compute_partial_grams, "cell bigint, value double"
    )
    sums = partial_grams.groupBy("cell").sum("value").toArrow()
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), width * width).reshape(
        width, width
    )


def map_vectors(
    factor: DataFrame, func: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply ``func`` to the ``vector`` column, passing each batch of rows as a matrix."""

    @arrow_udf("array<double>")
    def transform_batch(vectors: pa.Array) -> pa.Array:
        return as_list_array(func(as_matrix(vectors)))

    return factor.withColumn("vector", transform_batch("vector"))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of vectors to a NumPy matrix with one row per vector."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
