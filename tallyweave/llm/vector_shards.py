"""Partition vectors into overlapping shards of bounded size so that near neighbours are co-located."""

from functools import reduce
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyweave.llm.tiles import assign_comparison_tiles
from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import lookup_join

_MAX_CLUSTERS = 64
_CLUSTER_SAMPLE_SIZE = 2_048
_KMEANS_ITERATIONS = 8
_ROWS_PER_SLICE = 2_048
# A cluster that retains more than this fraction of its parent shard is too dense to partition spatially.
_DENSE_CLUSTER_FRACTION = 0.8


def normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return an L2-normalized float64 matrix. The embeddings must be finite, non-zero and of equal dimension."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def build_overlapping_shards(
    vectors: DataFrame, max_shard_rows: int, threshold: float, overlap: float = 1.0
) -> tuple[DataFrame, DataFrame]:
    """Return the shard assignments (one row per vector and ``shard``) and the cliques of near-duplicates.

    ``vectors`` must have the columns ``space``, ``vec_id``, ``copies`` and ``embedding``.

    Each space starts as one shard. Shards larger than ``max_shard_rows`` are split recursively with k-means; only
    centroid fitting uses a sample. A vector is assigned to its nearest cluster and to any other whose boundary is
    within ``overlap`` times the typical per-dimension distance between two vectors at the cosine ``threshold``.

    A cluster of near-duplicates is too dense to split. By the triangle inequality, its members within half the
    threshold angle of the centroid all match each other. They are returned as a ``clique``, with ``vec_id`` and
    ``copies``, and need no pairwise comparison. All other pairs in the cluster are compared in tiles.
    """
    columns = ["shard", "vec_id", "copies", "embedding"]
    initial_columns = {
        "shard": col("space"),
        "parent_rows": lit(float("inf")),
        "to_centre": lit(0.0),
    }
    pending = vectors.withColumns(initial_columns)
    small_shards = []
    dense_shards = []
    while True:
        is_dense = (count("*") > _DENSE_CLUSTER_FRACTION * F.max("parent_rows")).alias(
            "is_dense"
        )
        shard_sizes = pending.groupBy("shard").agg(count("*").alias("rows"), is_dense)
        oversized = materialize(shard_sizes.filter(col("rows") > max_shard_rows))
        small_shards.append(
            lookup_join(pending, oversized, ["shard"], "left_anti").select(*columns)
        )
        any_dense, any_splittable = oversized.agg(
            bool_or("is_dense"), bool_or(~col("is_dense"))
        ).first()
        members = lookup_join(pending, oversized, ["shard"])
        if any_dense:
            dense_shards.append(
                members.filter("is_dense").select(*columns, "to_centre")
            )
        if not any_splittable:
            break
        splittable = members.filter(~col("is_dense")).select(*columns, "rows")
        pending = materialize(
            _split_shards(splittable, max_shard_rows, overlap * sqrt(2 - 2 * threshold))
        )
    if not dense_shards:
        return reduce(DataFrame.union, small_shards), vectors.limit(0).select(
            "vec_id", "copies", lit(0).alias("clique")
        )
    tiles, cliques = _build_tiles_and_cliques(
        reduce(DataFrame.union, dense_shards), max_shard_rows, threshold
    )
    return reduce(DataFrame.union, [*small_shards, tiles.select(*columns)]), cliques


def _build_tiles_and_cliques(
    dense_shards: DataFrame, max_shard_rows: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    core_vectors = dense_shards.filter(
        col("to_centre") > sqrt((1 + threshold) / 2) + 1e-9
    )
    cliques = materialize(
        core_vectors.groupBy("vec_id", "copies").agg(F.min("shard").alias("clique"))
    )
    group_key = coalesce("clique", xxhash64("vec_id"))
    members = materialize(
        dense_shards.join(cliques, ["vec_id", "copies"], "left").withColumn(
            "party", group_key
        )
    )
    tiles = assign_comparison_tiles(
        members, "shard", "vec_id", ceil(max_shard_rows / 2)
    )
    # The search within a shard covers all its members, so tiles that pair a block with itself are redundant.
    return (
        tiles.filter(col("block") != col("opposite")).withColumn("shard", col("tile")),
        cliques,
    )


def _split_shards(members: DataFrame, max_shard_rows: int, radius: float) -> DataFrame:
    """Split each shard with k-means, assigning vectors in bounded slices and replicating the centroids to each."""

    def fit_centroids(sample: pa.Table) -> pa.Table:
        shard = sample["shard"][0].as_py()
        num_rows = sample["rows"][0].as_py()
        num_clusters = min(_MAX_CLUSTERS, ceil(3 * num_rows / max_shard_rows))
        centroids = _k_means(
            normalize_embeddings(sample.sort_by("draw")["embedding"]),
            num_clusters,
            radius,
        )
        return pa.table(
            {"shard": [shard], "rows": [num_rows], "centres": [centroids.tobytes()]}
        )

    def assign_clusters(vectors: pa.Table, model: pa.Table) -> pa.Table:
        if not len(vectors):
            return pa.table({})
        points = normalize_embeddings(vectors["embedding"])
        centroids = np.frombuffer(model["centres"][0].as_py()).reshape(
            -1, points.shape[1]
        )
        cosines = points @ centroids.T
        row_indices, clusters = _assign_cluster_memberships(
            cosines, centroids, radius / sqrt(points.shape[1])
        )
        assigned = vectors.take(row_indices).append_column(
            "cluster", pa.array(clusters)
        )
        return assigned.append_column(
            "to_centre", pa.array(cosines[row_indices, clusters])
        )

    sample_key = pmod(xxhash64("shard", "vec_id"), lit(2**53)) / 2**53
    sample = members.withColumn("draw", sample_key).filter(
        col("draw") * col("rows") < _CLUSTER_SAMPLE_SIZE
    )
    models = materialize(
        sample.groupBy("shard").applyInArrow(
            fit_centroids, "shard bigint, rows bigint, centres binary"
        )
    )
    num_slices = F.ceil(col("rows") / _ROWS_PER_SLICE)
    sliced = members.withColumn("slice", pmod(xxhash64("vec_id"), num_slices))
    replicated_models = models.withColumn(
        "slice", explode(sequence(lit(0), num_slices - 1))
    )
    schema = sliced.withColumns(
        {"cluster": lit(None).cast("bigint"), "to_centre": lit(None).cast("double")}
    ).schema
    cogrouped = sliced.groupBy("shard", "slice").cogroup(
        replicated_models.groupBy("shard", "slice")
    )
    child_shards = cogrouped.applyInArrow(assign_clusters, schema).withColumn(
        "shard", xxhash64("shard", "cluster")
    )
    return child_shards.withColumnRenamed("rows", "parent_rows").drop(
        "slice", "cluster"
    )


def _k_means(points: np.ndarray, num_clusters: int, merge_radius: float) -> np.ndarray:
    """Run spherical k-means, initialized from the first ``num_clusters`` points.

    Centroids within ``merge_radius`` of each other are merged to keep near-duplicates in the same cluster.
    """
    centroids = points[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        is_member = (points @ centroids.T).argmax(axis=1) == np.arange(len(centroids))[
            :, None
        ]
        sums = is_member @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
        centroids = centroids[
            ~np.tril(2 - 2 * centroids @ centroids.T < merge_radius**2, -1).any(axis=1)
        ]
    return centroids


def _assign_cluster_memberships(
    cosines: np.ndarray, centroids: np.ndarray, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))
    # The distance to the boundary of two clusters is the difference in cosines divided by the centroid distance.
    return np.nonzero(
        cosines.max(axis=1, keepdims=True) - cosines
        <= margin * distances[cosines.argmax(axis=1)]
    )
