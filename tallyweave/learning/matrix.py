"""A block-partitioned sparse count matrix that can be multiplied repeatedly without being reshuffled.

Rows and columns are hashed into the same number of bands, and each pair of bands defines a tile. Multiplication
replicates a key's vector to the tiles in its band and aggregates one partial sum from each, so shuffle cost scales
with the number of keys and bands rather than cells or tasks. The cells of a skewed key, such as a very frequent word
or a very long article, are spread across many tiles.
"""

from collections.abc import Callable
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tallyweave.learning.factors import as_list_array, as_matrix
from tallyweave.plans.packing import rechunk_tables, serialize_table, parcels, unpack

CELLS_PER_TILE_SETTING = "spark.tallyweave.matrix.cellsPerTile"
DEFAULT_CELLS_PER_TILE = 2**25

WeightFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_AXES = ("row", "column")


class CountMatrix:
    """A tiled sparse matrix built from materialized (row key, column key, count) ``cells``.

    ``rows`` and ``columns`` each hold a key and a scale used to weight its cells; cells with other keys are
    dropped. If ``columns`` is omitted, the matrix is symmetrized by adding its transpose. ``total`` is the sum of
    the cell counts. Tiles are cached inside ``with`` blocks, and lost tiles are recomputed from the inputs.
    """

    def __init__(
        self, cells: DataFrame, rows: DataFrame, columns: DataFrame | None = None
    ):
        self._mirrored = columns is None
        scales = {"row": rows, "column": rows if self._mirrored else columns}
        self._keys = {axis: scale_df.schema[0] for axis, scale_df in scales.items()}
        cells_per_tile = int(
            cells.sparkSession.conf.get(
                CELLS_PER_TILE_SETTING, str(DEFAULT_CELLS_PER_TILE)
            )
        )
        self._bands = max(
            2, ceil(sqrt(cells.count() * (2 if self._mirrored else 1) / cells_per_tile))
        )

        cells = cells.toDF(*_AXES, "cnt").dropna()
        if self._mirrored:
            is_upper = self._band("row") <= self._band("column")
            upper = (
                when(is_upper, col(axis)).otherwise(col(other))
                for axis, other in (_AXES, _AXES[::-1])
            )
            cells = cells.select(*upper, "cnt").toDF(*_AXES, "cnt")
        packed = parcels(
            cells.withColumn("tile", self._tile(*map(self._band, _AXES))), "tile"
        )
        row_keys, column_keys = (
            self._to_tiles(scales[axis].toDF(axis, "scale"), axis) for axis in _AXES
        )
        keys = row_keys.unionByName(column_keys, allowMissingColumns=True)
        grouped = (
            self._placed(packed)
            .groupBy("tile")
            .cogroup(self._placed(keys).groupBy("tile"))
        )
        tiles = grouped.applyInArrow(
            _index_tile_cells, "tile int, part string, total double, parcel binary"
        )
        self._tiles = self._placed(tiles).sortWithinPartitions("tile")
        self._open_blocks = 0

    def __enter__(self) -> "CountMatrix":
        if not self._open_blocks:
            self.total = (
                self._tiles.persist().agg(zeroifnull(F.sum("total"))).first()[0]
            )
        self._open_blocks += 1
        return self

    def __exit__(self, *exc_info) -> None:
        self._open_blocks -= 1
        if not self._open_blocks:
            self._tiles.unpersist()

    def product(
        self, factor: DataFrame, width: int, weigh: WeightFunction
    ) -> DataFrame:
        """Multiply the weighted matrix by ``factor`` and return a factor keyed by the opposite axis.

        ``weigh`` computes the cell weights from the counts, row scales and column scales.
        """
        source, target = (
            _AXES if self._keys["row"].name in factor.columns else _AXES[::-1]
        )
        directions = (
            [(source, target), (target, source)]
            if self._mirrored
            else [(source, target)]
        )
        vectors = self._to_tiles(
            factor.select(self._keys[source].name, "vector").toDF(source, "vector"),
            source,
        )
        grouped = self._tiles.groupBy("tile").cogroup(
            self._placed(vectors.toDF("key", "vector", "tile")).groupBy("tile")
        )
        key_field = self._keys[target]
        schema = f"key {key_field.dataType.simpleString()}, vector array<double>"
        partial_sums = grouped.applyInArrow(
            lambda tile, block: _multiply_tile(tile, block, directions, weigh), schema
        )
        sums = array(*(F.sum(col("vector")[i]) for i in range(width)))
        return partial_sums.groupBy("key").agg(sums).toDF(key_field.name, "vector")

    def _band(self, axis: str) -> Column:
        return pmod(xxhash64(axis), lit(self._bands)).cast("int")

    def _tile(self, row_band: Column, column_band: Column) -> Column:
        if self._mirrored:
            row_band, column_band = least(row_band, column_band), greatest(
                row_band, column_band
            )
        return row_band * self._bands + column_band

    def _to_tiles(self, df: DataFrame, axis: str) -> DataFrame:
        """Replicate each row to every ``tile`` in its key's band."""
        replicated = df.withColumn(
            "tile", explode(sequence(lit(0), lit(self._bands - 1)))
        )
        bands = (
            self._band(axis) if tile_axis == axis else col("tile")
            for tile_axis in _AXES
        )
        return replicated.withColumn("tile", self._tile(*bands))

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._bands**2, "tile")


def _index_tile_cells(packed: pa.Table, keys: pa.Table) -> pa.Table:
    """Encode a tile as row and column key lookup tables, plus chunks of cells that reference keys by index."""
    if not (len(packed) and len(keys)):
        return pa.table({})
    lookups = {
        axis: keys.select([axis, "scale"]).drop_null().rename_columns(["key", "scale"])
        for axis in _AXES
    }
    used = {axis: np.zeros(len(lookups[axis]), bool) for axis in _AXES}
    parts = []
    for chunk in rechunk_tables(map(unpack, packed["parcel"])):
        indices = {
            axis: pc.index_in(chunk[axis], lookups[axis]["key"]) for axis in _AXES
        }
        cells = pa.table({**indices, "cnt": chunk["cnt"]}).drop_null()
        rows, columns = (cells[axis].to_numpy().astype(np.int64) for axis in _AXES)
        used["row"][rows] = used["column"][columns] = True
        ordered = cells.take(np.argsort(rows << 32 | columns))
        parts.append(
            (
                "cells",
                float(cells["cnt"].to_numpy().sum()),
                serialize_table(ordered, use_dictionary=["cnt"]),
            )
        )
    parts += [
        (
            axis,
            0.0,
            serialize_table(lookups[axis].append_column("used", pa.array(used[axis]))),
        )
        for axis in _AXES
    ]
    tile_ids = pa.repeat(packed["tile"][0], len(parts))
    return pa.table(
        [tile_ids, *map(pa.array, zip(*parts))], ["tile", "part", "total", "parcel"]
    )


def _multiply_tile(
    tile: pa.Table,
    factor: pa.Table,
    directions: list[tuple[str, str]],
    weigh: WeightFunction,
) -> pa.Table:
    """Compute a tile's partial sums for each (source, target) axis pair. Missing vectors are treated as zeros."""
    if not (len(tile) and len(factor)):
        return pa.table({})
    parts = list(zip(tile["part"].to_pylist(), tile["parcel"]))
    lookups = {part: unpack(payload) for part, payload in parts if part in _AXES}
    scales = {axis: lookups[axis]["scale"].to_numpy() for axis in _AXES}
    padded_factor = np.pad(as_matrix(factor["vector"]), ((0, 1), (0, 0)))
    vectors, sums = {}, {}
    for source, target in directions:
        factor_indices = pc.index_in(lookups[source]["key"], factor["key"]).fill_null(
            len(factor)
        )
        vectors[source] = np.ascontiguousarray(
            padded_factor[factor_indices.to_numpy()].T
        )
        sums[target] = np.zeros((padded_factor.shape[1], len(lookups[target])))
    for cells in (unpack(payload) for part, payload in parts if part == "cells"):
        indices = {axis: cells[axis].to_numpy().astype(np.intp) for axis in _AXES}
        weights = weigh(
            cells["cnt"].to_numpy().astype(np.float64),
            *(scales[axis][indices[axis]] for axis in _AXES),
        )
        for source, target in directions:
            for component, acc in zip(vectors[source], sums[target]):
                acc += np.bincount(
                    indices[target], component[indices[source]] * weights, len(acc)
                )
    return pa.concat_tables(
        pa.table(
            {"key": lookups[axis]["key"], "vector": as_list_array(sums[axis].T)}
        ).filter(lookups[axis]["used"])
        for axis in sums
    )
