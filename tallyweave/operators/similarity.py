"""Pairwise vocabulary similarity between groups of text."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    xxhash64,
)

from tallyweave.plans.scratch import materialize
from tallyweave.plans.sizes import require_positive


def vocabulary_similarity(
    counts: DataFrame, by: str, groups_per_block: int = 256
) -> DataFrame:
    """Compute ``shared_words``, ``jaccard`` and ``cosine`` for each pair of non-null groups that share a word.

    Each pair is identified by ``<by>_a`` and ``<by>_b``, in ascending order. Intersection sizes and dot products
    come from multiplying the word-by-group matrix with its transpose. Each task multiplies its own rows and Spark
    sums the partial results, which avoids exploding each word into all pairs of its groups. To bound the row
    width when there are many groups, they are hashed into blocks and multiplied two blocks at a time.
    """
    require_positive("groups_per_block", groups_per_block)
    counts = materialize(counts.filter(col(by).isNotNull()))
    sum_of_squares = F.sum(F.pow("cnt", 2)).alias("squares")
    group_stats = materialize(
        counts.groupBy(by).agg(count("*").alias("words"), sum_of_squares)
    )
    num_blocks = max(1, math.ceil(group_stats.count() / groups_per_block))

    def get_block_id(group_col: str) -> Column:
        return pmod(xxhash64(group_col), lit(num_blocks))

    def get_tile_id(block_a: Column, block_b: Column) -> Column:
        return least(block_a, block_b) * num_blocks + greatest(block_a, block_b)

    replicated = counts.withColumn(
        "partner", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    cells = collect_list(struct(col(by).alias("group"), "cnt")).alias("cells")
    matrix_rows = replicated.groupBy(
        get_tile_id(get_block_id(by), col("partner")).alias("tile"), "word"
    ).agg(cells)
    shared_rows = (
        matrix_rows.filter(size("cells") > 1)
        .select("tile", "cells")
        .sortWithinPartitions("tile")
    )
    dtype = counts.schema[by].dataType.simpleString()
    partial_products = shared_rows.mapInArrow(
        _compute_pairwise_products,
        f"tile long, one {dtype}, other {dtype}, shared long, dot double",
    )

    col_a, col_b = f"{by}_a", f"{by}_b"
    pairs = (
        partial_products.filter(
            col("tile") == get_tile_id(get_block_id("one"), get_block_id("other"))
        )
        .groupBy(
            least("one", "other").alias(col_a), greatest("one", "other").alias(col_b)
        )
        .agg(F.sum("shared").alias("shared_words"), F.sum("dot").alias("dot"))
        .join(group_stats.toDF(col_a, "words_a", "squares_a"), col_a)
        .join(group_stats.toDF(col_b, "words_b", "squares_b"), col_b)
    )
    jaccard = col("shared_words") / (
        col("words_a") + col("words_b") - col("shared_words")
    )
    cosine = col("dot") / sqrt(col("squares_a") * col("squares_b"))
    return pairs.select(
        col_a, col_b, "shared_words", jaccard.alias("jaccard"), cosine.alias("cosine")
    )


def _compute_pairwise_products(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial shared-word counts and dot products for the group pairs in each batch of matrix rows."""
    for batch in batches:
        for tile_id in pc.unique(batch["tile"]):
            rows = batch["cells"].filter(pc.equal(batch["tile"], tile_id))
            cells = rows.flatten()
            groups = cells.field("group").dictionary_encode()
            matrix = np.zeros((len(rows), len(groups.dictionary)))
            matrix[pc.list_parent_indices(rows), groups.indices] = cells.field("cnt")
            indicator = np.sign(matrix)
            shared_counts = indicator.T @ indicator
            dot_products = matrix.T @ matrix
            indices_a, indices_b = np.nonzero(np.triu(shared_counts, 1))
            yield pa.record_batch(
                {
                    "tile": pa.repeat(tile_id, len(indices_a)),
                    "one": groups.dictionary.take(indices_a),
                    "other": groups.dictionary.take(indices_b),
                    "shared": shared_counts[indices_a, indices_b].astype(np.int64),
                    "dot": dot_products[indices_a, indices_b],
                }
            )
