"""Approximate nearest neighbour search over word vectors, using an inverted file (IVF) index.

Words are partitioned into cells around k-means centroids, and each word is compared only with the words in its
nearest cells. The probe count is calibrated by running a brute-force search on a sample and choosing enough cells
to reach the target recall. Cells are grouped into a few large shards, and each query word is shuffled once to each
shard, regardless of how many cells it probes there.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    flatten,
    lit,
    percentile,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from tallyweave.learning.factors import as_list_array, as_matrix
from tallyweave.learning.word_vectors import unit_length
from tallyweave.plans.ranking import top_per_group
from tallyweave.plans.scratch import materialize

# Limit the data collected to fit centroids and measure recall. Every word is still indexed and queried.
_MAX_CELLS = 4_096
_SAMPLED_WORDS = 50_000
_AUDITED_WORDS = 500
_KMEANS_ITERATIONS = 10
_BLOCK_WORDS, _TILE_WORDS = 4_096, 2**18


def with_similar_words(
    vectors: DataFrame, k: int = 10, recall: float = 0.95, words_per_cell: int = 128
) -> DataFrame:
    """Add each word's top ``k`` ``similar_words`` and their cosine ``similarities``, most similar first.

    ``recall`` is the approximate fraction of true neighbours found. Neighbours with similarity <= 0 are excluded.
    """
    nonzero = vectors.select("word", "vector").filter(
        exists("vector", lambda value: value != 0)
    )
    sample = (
        nonzero.orderBy(xxhash64("word"))
        .limit(_SAMPLED_WORDS)
        .select("vector")
        .toArrow()["vector"]
    )
    if not len(sample):
        output_types = {
            "similar_words": "array<string>",
            "similarities": "array<double>",
        }
        return vectors.withColumns(
            {name: array().cast(data_type) for name, data_type in output_types.items()}
        )
    sample = as_matrix(sample)
    num_words = nonzero.count()
    centroids = _fit_centroids(
        sample, min(_MAX_CELLS, ceil(num_words / words_per_cell))
    )
    num_probes = _estimate_probe_count(
        nonzero, sample[-_AUDITED_WORDS:], centroids, k, recall
    )

    @arrow_udf("bigint")
    def assign_cell(batch: pa.Array) -> pa.Array:
        return pa.array(
            _find_nearest_neighbours(as_matrix(batch), centroids, 1)[0].ravel()
        )

    indexed = materialize(nonzero.withColumn("cell", assign_cell("vector")))
    shard_results = _search_cells(indexed, num_words, centroids, num_probes, k + 1)
    candidates = sort_array(flatten(collect_list("near")), asc=False)
    neighbours = F.filter(
        candidates,
        lambda candidate: (candidate.similarity > 0) & (candidate.word != col("word")),
    )
    nearest = shard_results.groupBy("word").agg(F.slice(neighbours, 1, k).alias("near"))
    output_cols = {
        "similar_words": coalesce("near.word", array()),
        "similarities": coalesce("near.similarity", array()),
    }
    return vectors.join(nearest, "word", "left").withColumns(output_cols).drop("near")


def _find_nearest_neighbours(
    queries: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of up to ``k`` nearest targets per query, most similar first."""
    indices, similarities = [], []
    for batch in np.array_split(queries, ceil(len(queries) / 512)):
        scores = batch @ targets.T
        top_k = np.argpartition(-scores, min(k, len(targets)) - 1)[:, :k]
        indices.append(
            np.take_along_axis(
                top_k, np.argsort(-np.take_along_axis(scores, top_k, 1)), 1
            )
        )
        similarities.append(np.take_along_axis(scores, indices[-1], 1))
    return np.vstack(indices), np.vstack(similarities).astype(np.float64)


def _fit_centroids(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = sample[:num_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums, _find_nearest_neighbours(sample, centroids, 1)[0].ravel(), sample
        )
        centroids = unit_length(sums)
    return centroids


def _estimate_probe_count(
    vectors: DataFrame,
    queries: np.ndarray,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_ranks = (
            np.argsort(_find_nearest_neighbours(queries, centroids, len(centroids))[0])
            + 1
        )
        for targets in (as_matrix(batch["vector"]) for batch in batches):
            indices, similarities = _find_nearest_neighbours(queries, targets, k + 1)
            probes = np.take_along_axis(
                cell_ranks,
                _find_nearest_neighbours(targets, centroids, 1)[0].ravel()[indices],
                1,
            )
            query_ids = np.arange(len(queries)).repeat(indices.shape[1])
            yield pa.record_batch(
                {
                    "query": query_ids,
                    "similarity": similarities.ravel(),
                    "probe": probes.ravel(),
                }
            )

    candidates = vectors.select("vector").mapInArrow(
        search_exact, "query bigint, similarity double, probe bigint"
    )
    # Skip the top match, which is the query word itself.
    ground_truth = top_per_group(
        candidates, ["query"], [desc("similarity"), "probe"], k + 1
    ).filter(col("pos") > 1)
    return ceil(ground_truth.agg(percentile("probe", recall)).first()[0] or 1)


def _search_cells(
    indexed: DataFrame, num_words: int, centroids: np.ndarray, num_probes: int, k: int
) -> DataFrame:
    """Return candidate neighbours, ``near``, per ``word`` and shard. Oversized cells are split across shards."""

    def search_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(queries) and len(shard)):
            return pa.table({})
        shard = shard.sort_by("word")
        targets = as_matrix(shard["vector"])
        cells = shard["cell"].to_numpy()
        indices, scores = _find_nearest_in_cells(
            as_matrix(queries["vector"]), targets, cells, centroids, num_probes, k
        )
        words = shard["word"].combine_chunks().take(indices.ravel())
        matches = pa.StructArray.from_arrays(
            [scores.ravel(), words], ["similarity", "word"]
        )
        return pa.table(
            {
                "word": queries["word"],
                "near": pa.ListArray.from_arrays(
                    as_list_array(indices).offsets, matches
                ),
            }
        )

    spark = indexed.sparkSession
    num_shards = max(2, ceil(num_words / _TILE_WORDS))
    num_buckets = max(
        num_shards,
        min(
            ceil(num_words / _BLOCK_WORDS),
            spark.sparkContext.defaultParallelism // num_shards,
        ),
    )
    block_counts = broadcast(
        indexed.groupBy("cell").agg(F.ceil(count("*") / _BLOCK_WORDS).alias("blocks"))
    )
    shard_id = (col("cell") + pmod(xxhash64("word"), "blocks")) % num_shards
    target_df = indexed.join(block_counts, "cell").withColumn("shard", shard_id)
    query_df = indexed.withColumn("party", pmod(xxhash64("word"), lit(num_buckets)))

    def group_by_tile(df: DataFrame, replica_col: str, num_replicas: int):
        replicated = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        keyed = replicated.select(
            "word",
            "vector",
            "cell",
            (col("party") * num_shards + col("shard")).cast("int"),
        )
        return (
            keyed.toDF("word", "vector", "cell", "tile")
            .repartitionById(num_buckets * num_shards, "tile")
            .groupBy("tile")
        )

    grouped = group_by_tile(query_df, "shard", num_shards).cogroup(
        group_by_tile(target_df, "party", num_buckets)
    )
    return grouped.applyInArrow(
        search_shard,
        "word string, near array<struct<similarity: double, word: string>>",
    )


def _find_nearest_in_cells(
    queries: np.ndarray,
    targets: np.ndarray,
    cells: np.ndarray,
    centroids: np.ndarray,
    num_probes: int,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of the top ``k`` targets in each query's probed cells.

    Results are zero-padded to length ``k``. Ties go to the target with the higher index.
    """
    order = np.argsort(cells, kind="stable")
    indices_by_cell = np.split(order, np.flatnonzero(np.diff(cells[order])) + 1)
    blocks = [
        target_ids
        for cell in indices_by_cell
        for target_ids in np.array_split(cell, ceil(len(cell) / 512))
    ]
    results = []
    for batch in np.array_split(queries, ceil(len(queries) / _BLOCK_WORDS)):
        is_probed = np.zeros((len(centroids), len(batch)), bool)
        is_probed[
            _find_nearest_neighbours(batch, centroids, num_probes)[0],
            np.arange(len(batch))[:, None],
        ] = True
        # Positive floats sort like their bit patterns, so one packed int64 orders by similarity, then target index.
        top_k = np.zeros((len(batch), k), np.int64)
        for target_ids in blocks:
            query_ids = np.flatnonzero(is_probed[cells[target_ids[0]]])
            score_bits = (
                (batch[query_ids] @ targets[target_ids].T)
                .astype(np.float32, copy=False)
                .view(np.int32)
            )
            improves = score_bits.max(axis=1) >= top_k[query_ids, 0] >> 32
            merged = np.hstack(
                [
                    top_k[query_ids[improves]],
                    score_bits[improves].astype(np.int64) << 32 | target_ids,
                ]
            )
            top_k[query_ids[improves]] = np.partition(merged, -k)[:, -k:]
        results.append(top_k)
    top_k = np.vstack(results)
    return top_k & (2**32 - 1), (top_k >> 32).astype(np.int32).view(
        np.float32
    ).astype(np.float64)
