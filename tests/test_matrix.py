"""Test that tiled matrix products match dense products at any tile size and shuffle only the factor matrix."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyweave.learning.factors import as_list_array
from tallyweave.learning.matrix import CELLS_PER_TILE_SETTING, CountMatrix
from tallyweave.plans.packing import count_row_occurrences
from tests.support import collect_multiset, shuffled_bytes

SIZE = 400


@pytest.mark.parametrize("per_tile", [10**4, 10**6])
@pytest.mark.parametrize("mirrored", [False, True])
def test_product_matches_dense_product_without_shuffling_cells(
    spark, configure, per_tile, mirrored
):
    configure({CELLS_PER_TILE_SETTING: str(per_tile)})
    rng = np.random.default_rng(0)
    keys = np.arange(SIZE)
    counts = rng.integers(0, 999, (SIZE, SIZE))
    scales = rng.random(SIZE)
    factor = rng.random((SIZE, 3))
    rows, columns = np.nonzero(counts)
    cells = spark.createDataFrame(
        pa.table({"a": rows, "b": columns, "cnt": counts[rows, columns]})
    )
    cells = cells.union(
        spark.createDataFrame([(None, 1, 5), (1, SIZE, 5)], "a long, b long, cnt long")
    )
    scales_df = spark.createDataFrame(pa.table({"a": keys, "scale": scales}))
    vectors = spark.createDataFrame(
        pa.table({"a": keys, "vector": as_list_array(factor)})
    ).filter("a > 0")

    with CountMatrix(
        cells, scales_df, None if mirrored else scales_df.toDF("b", "scale")
    ) as matrix:
        bytes_before = shuffled_bytes(spark)
        product = dict(
            matrix.product(
                vectors,
                3,
                lambda count, row_scale, column_scale: count * row_scale * column_scale,
            ).collect()
        )
        assert shuffled_bytes(spark) - bytes_before < 2 * counts.size
        assert matrix.total == counts.sum()
    weights = (counts + counts.T * mirrored) * np.outer(scales, scales)
    assert sorted(product) == list(keys)
    assert np.array([product[key] for key in keys]) == pytest.approx(
        weights[1:].T @ factor[1:]
    )


def test_packed_counts_distinguish_nulls_from_empty_strings(spark):
    rows = [("a", None), ("a", ""), (None, None), ("a\0", "b"), ("a", "\0b")] * 3 + [
        ("a", "")
    ]
    counts = count_row_occurrences(
        spark.createDataFrame(rows, "one string, other string"), 3
    )
    assert collect_multiset(counts) == Counter(
        (*row, count) for row, count in Counter(rows).items()
    )
