"""Group near-duplicate vectors by cosine similarity using a sharded proximity graph.

Identical vectors are deduplicated, then the vectors are clustered into overlapping shards. A robust-pruned graph is
built per shard, and each vector's adjacency lists are merged across its shards. Each shard then runs a range search
for every member on its part of the merged graph and verifies the candidates in double precision. Shards emit only a
neighbour count and one spanning edge per vector, never all pairs. Every run checks recall against brute force.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    avg,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    forall,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from tallyweave.llm.batches import Batches, runs
from tallyweave.llm.components import connected_components, local_components
from tallyweave.llm.vector_graph import (
    NO_POINT,
    build_graph,
    build_padded_lists,
    pair_cosines,
    range_search,
)
from tallyweave.llm.vector_shards import build_overlapping_shards, normalize_embeddings
from tallyweave.llm.words import find_sorted
from tallyweave.plans.scratch import keeps_only_result, materialize
from tallyweave.plans.sizes import require_positive
from tallyweave.plans.skew import lookup_join

# Widen the search radius, because points just out of range may be the only path to some points within it.
_SHARD_OVERHEAD_FACTOR = 1.5
_AUDIT_BLOCK_ROWS = 2_048


@dataclass(frozen=True)
class GraphSearchConfig:
    """Similarity threshold and graph search settings for near-duplicate detection.

    The recall audit samples up to ``audit_queries`` vectors by id hash and compares them with all others. If recall is
    below ``min_recall``, the search is retried with ``overlap`` and ``beam`` doubled, up to ``attempts`` runs in total.
    """

    threshold: float = 0.93
    shard_rows: int = 1_024
    overlap: float = 1.0
    degree: int = 16
    beam: int = 24
    audit_queries: int = 2_000
    min_recall: float = 0.9
    attempts: int = 3

    def __post_init__(self):
        if not -1 < self.threshold < 1:
            raise ValueError(
                f"threshold must lie between -1 and 1, not {self.threshold!r}"
            )
        for name in ("shard_rows", "degree", "beam", "audit_queries", "attempts"):
            require_positive(name, getattr(self, name))


@keeps_only_result
def near_duplicate_vectors(
    embeddings: DataFrame, search: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Group near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``recall``.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label``. Only vectors with the same dimension and label are
    compared. A vector never matches if its id, label or any element is null, if any element is non-finite, or if all
    elements are zero. ``component_id`` is the minimum id in the connected component, and that vector is marked
    ``kept``. Rows with the same id, including null, are deduplicated to one vector, chosen by hash. ``recall`` is the
    audited recall, and the run fails if it can't reach ``min_recall``. Identical vectors count as linked. Other columns
    are ignored, and empty input produces no rows.
    """
    prepared_df = _prepare_embeddings(embeddings)
    digests_df = materialize(
        prepared_df.groupBy("vec_id").agg(F.max("digest").alias("digest"))
    )
    valid_df = digests_df.filter(isnotnull("digest"))
    canonical_df = materialize(
        valid_df.groupBy("digest").agg(
            F.min("vec_id").alias("vec_id"), count("*").alias("copies")
        )
    )
    vectors_df = materialize(
        prepared_df.join(canonical_df, ["vec_id", "digest"]).distinct().drop("digest")
    )

    links_df, recall = _search_with_recall_check(vectors_df, search)
    components_df = connected_components(
        links_df.select("vec_id", "linked_to")
    ).withColumnRenamed("node", "vec_id")
    neighbour_counts_df = links_df.groupBy("vec_id").agg(
        F.sum("partners").alias("partners")
    )
    assignments_df = (
        canonical_df.join(neighbour_counts_df, "vec_id", "left")
        .join(components_df, "vec_id", "left")
        .select(
            "digest",
            (zeroifnull("partners") + col("copies") - 1).alias("n_links"),
            coalesce("component", "vec_id").alias("component_id"),
        )
    )
    valid_results_df = lookup_join(
        valid_df, materialize(assignments_df), ["digest"]
    ).drop("digest")
    results_df = valid_results_df.union(
        digests_df.filter(isnull("digest")).select("vec_id", lit(0), "vec_id")
    )
    return results_df.withColumns(
        {"kept": col("vec_id").eqNullSafe(col("component_id")), "recall": lit(recall)}
    )


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding``, the blocking key ``space`` and a ``digest`` (null for invalid vectors)."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_normalizable = is_finite & exists("embedding", lambda value: value != 0)
    space = xxhash64("label", size("embedding"))
    digest = array(
        xxhash64(space, "embedding"), xxhash64(bitwise_not(space), "embedding")
    )
    digest_if_valid = when(
        isnotnull("vec_id") & isnotnull("label") & is_normalizable, digest
    ).alias("digest")
    return embeddings.select(
        col("vec_id").cast("bigint"), "embedding", space.alias("space"), digest_if_valid
    )


def _search_with_recall_check(
    vectors: DataFrame, search: GraphSearchConfig
) -> tuple[DataFrame, float]:
    expected_df = materialize(_count_exact_neighbours(vectors, search))
    for _ in range(search.attempts):
        links_df = _search_shards(vectors, search)
        actual_df = links_df.groupBy("vec_id").agg(F.sum("partners").alias("found"))
        audit_df = expected_df.join(actual_df, "vec_id", "left").fillna(0)
        # Pairwise recall is dominated by large clusters and per-vector recall by small ones. Both must meet min_recall.
        recall_col = least(
            F.sum("found") / F.sum("partners"), avg(col("found") / col("partners"))
        )
        recall = audit_df.agg(coalesce(recall_col, lit(1.0))).first()[0]
        if recall >= search.min_recall:
            return links_df, recall
        search = replace(search, overlap=2 * search.overlap, beam=2 * search.beam)
    raise RuntimeError(
        f"recall is {recall:.3f}, below {search.min_recall}; raise overlap, beam or attempts"
    )


def _count_exact_neighbours(vectors: DataFrame, search: GraphSearchConfig) -> DataFrame:
    """Count each sampled vector's neighbours (``partners``) by brute force, omitting vectors that have none."""
    queries = (
        vectors.orderBy(xxhash64("vec_id"))
        .limit(search.audit_queries)
        .toArrow()
        .sort_by("space")
    )

    def count_neighbours(batches: Batches) -> Batches:
        spaces = queries["space"].to_numpy()
        ids = queries["vec_id"].to_numpy()
        queries_by_space = {
            spaces[group.start]: (
                ids[group],
                normalize_embeddings(queries["embedding"][group]),
            )
            for group in runs(spaces)
        }
        for batch in batches:
            batch = batch.filter(pc.is_in(batch["space"], pa.array(spaces))).sort_by(
                "space"
            )
            keys = batch["space"].to_numpy()
            for group in runs(keys + np.arange(len(batch)) // _AUDIT_BLOCK_ROWS):
                (query_ids, query_vectors), block = (
                    queries_by_space[keys[group.start]],
                    batch[group],
                )
                is_match = (
                    query_vectors @ normalize_embeddings(block["embedding"]).T
                    >= search.threshold
                )
                neighbour_counts = (
                    is_match & (query_ids[:, None] != block["vec_id"].to_numpy())
                ) @ block["copies"].to_numpy()
                yield pa.record_batch(
                    {"vec_id": query_ids, "partners": neighbour_counts}
                ).filter(neighbour_counts > 0)

    partial_counts_df = vectors.mapInArrow(
        count_neighbours, "vec_id bigint, partners bigint"
    )
    return partial_counts_df.groupBy("vec_id").agg(F.sum("partners").alias("partners"))


@keeps_only_result
def _search_shards(vectors: DataFrame, search: GraphSearchConfig) -> DataFrame:
    """Return each matched ``vec_id`` with its ``partners`` count and one ``linked_to`` id, per shard or clique."""
    members_df, cliques_df = build_overlapping_shards(
        vectors, search.shard_rows, search.threshold, search.overlap
    )
    adjacency_df = members_df.groupBy("shard").applyInArrow(
        lambda shard: _build_adjacency_lists(shard, search),
        "shard bigint, vec_id bigint, neighbours array<bigint>",
    )
    neighbours_col = array_sort(
        array_distinct(flatten(collect_list("neighbours")))
    ).alias("neighbours")
    merged_df = adjacency_df.groupBy("vec_id").agg(
        neighbours_col, collect_list("shard").alias("shards")
    )
    merged_df = materialize(merged_df.join(cliques_df.drop("copies"), "vec_id", "left"))
    cogrouped = members_df.groupBy("shard").cogroup(
        merged_df.withColumn("shard", explode("shards")).groupBy("shard")
    )
    links_df = cogrouped.applyInArrow(
        lambda shard, nodes: _find_shard_links(shard, nodes, search),
        "vec_id bigint, partners bigint, linked_to bigint",
    )
    clique_stats_df = cliques_df.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("vec_id").alias("least")
    )
    clique_members_df = lookup_join(cliques_df, clique_stats_df, ["clique"])
    return links_df.union(
        clique_members_df.select("vec_id", col("total") - col("copies"), "least")
    )


def _build_adjacency_lists(shard: pa.Table, search: GraphSearchConfig) -> pa.Table:
    shard = shard.sort_by("vec_id")
    graph = build_graph(
        normalize_embeddings(shard["embedding"]).astype(np.float32),
        search.degree,
        search.beam,
    )
    offsets = np.cumulative_sum(
        np.count_nonzero(graph != NO_POINT, axis=1),
        include_initial=True,
        dtype=np.int32,
    )
    neighbours = pa.ListArray.from_arrays(
        offsets, shard["vec_id"].to_numpy()[graph[graph != NO_POINT]]
    )
    return shard.select(["shard", "vec_id"]).append_column("neighbours", neighbours)


def _find_shard_links(
    shard: pa.Table, nodes: pa.Table, search: GraphSearchConfig
) -> pa.Table:
    """Find near duplicates within a shard. ``nodes`` holds each member's row of the merged graph."""
    shard = shard.sort_by("vec_id")
    nodes = nodes.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    points = normalize_embeddings(shard["embedding"])
    sources, targets = _explode_lists(nodes["neighbours"])
    targets = find_sorted(ids, targets)
    graph = build_padded_lists(sources[targets >= 0], targets[targets >= 0], len(ids))
    is_candidate = range_search(
        points.astype(np.float32),
        graph,
        1 - _SHARD_OVERHEAD_FACTOR * (1 - search.threshold),
        search.beam,
    )

    left, right = np.nonzero(np.triu(is_candidate, 1))
    is_match = np.zeros_like(is_candidate)
    is_match[left, right] = is_match[right, left] = (
        pair_cosines(points, left, right) >= search.threshold
    )
    neighbour_counts = (is_match & ~_counted_elsewhere(nodes)) @ shard[
        "copies"
    ].to_numpy()
    links = pa.table(
        {
            "vec_id": ids,
            "partners": neighbour_counts,
            "linked_to": ids[local_components(is_match)],
        }
    )
    return links.filter(is_match.any(axis=1))


def _counted_elsewhere(nodes: pa.Table) -> np.ndarray:
    """Flag pairs counted outside this shard: a pair counts in its clique, if any, or else its lowest common shard."""
    row_indices, shards = _explode_lists(nodes["shards"])
    is_earlier = shards < nodes["shard"][0].as_py()
    earlier_shards, col_indices = np.unique(shards[is_earlier], return_inverse=True)
    is_member = np.zeros((len(nodes), len(earlier_shards)), np.float32)
    is_member[row_indices[is_earlier], col_indices] = 1
    cliques = nodes["clique"].fill_null(0).to_numpy()
    in_clique = nodes["clique"].is_valid().to_numpy()
    return (is_member @ is_member.T > 0) | ((cliques[:, None] == cliques) & in_clique)


def _explode_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent row index and value of every list element."""
    lists = lists.combine_chunks()
    return lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()
