"""Connected components over graphs of duplicate pairs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, nullif

from tallyweave.plans.scratch import LoopState
from tallyweave.plans.skew import lookup_join


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the minimum reachable id. Roots are omitted.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star centred on its
    minimum id. Each step only needs the minimum neighbour per node, which is partially aggregated, so the neighbours
    of a high-degree node are never collected. A chain of n nodes takes about log2(n) steps of each kind.
    """
    src, dst = map(col, pairs.columns)
    oriented_df = pairs.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("to")
    )
    edges = LoopState(oriented_df.distinct())
    while not _is_star_forest(edges.table):
        edges.advance(_large_star(edges.table))
        edges.advance(_small_star(edges.table))
    return edges.table.withColumnRenamed("to", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = (
        edges.groupBy("node")
        .agg(F.min("to").alias("least"))
        .withColumnRenamed("node", "to")
    )
    return lookup_join(edges, min_neighbour_df, ["to"], "left").select(
        "node", coalesce("least", "to").alias("to")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    with_min_df = lookup_join(
        edges, edges.groupBy("node").agg(F.min("to").alias("least")), ["node"]
    )
    new_src = coalesce(nullif("to", "least"), "node")
    return with_min_df.select(
        new_src.alias("node"), col("least").alias("to")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints_df = edges.select("node", lit(True).alias("is_leaf")).union(
        edges.select("to", lit(False))
    )
    return (
        endpoints_df.groupBy("node")
        .agg((F.max("is_leaf") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def local_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an in-memory symmetric adjacency matrix with its minimum reachable row index."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
