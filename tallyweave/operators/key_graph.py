"""Graph algorithms over linked keys, implemented as self-joins that iterate until convergence.

For both algorithms, the number of iterations grows logarithmically with the length of the longest path.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tallyweave.plans.scratch import LoopState, materialize
from tallyweave.plans.skew import balanced_join, lookup_join


def connected_components(links: DataFrame, key: str, linked_key: str) -> DataFrame:
    """Label each non-null key ``k`` in either column with its component's minimum key ``group_k`` and ``group_size``.

    Edges are undirected, and paths can be any length. The large-star and small-star steps of Kiveris et al.
    (2014) alternate until each component is a star centred on its minimum key. No step collects a node's
    adjacency list, so a high-degree node or giant component costs no more than its share of the rows.
    """
    edges = links.filter(col(key) != col(linked_key)).select(
        greatest(key, linked_key).alias("high"), least(key, linked_key).alias("low")
    )
    state = LoopState(edges.distinct())
    while not _is_star_forest(state.table):
        state.advance(_large_star(state.table))
        state.advance(_small_star(state.table))

    nodes = links.select(explode(array(key, linked_key)).alias("k")).dropna()
    candidate_labels = nodes.select("k", col("k").alias("group_k")).union(
        state.table.select("high", "low")
    )
    components = materialize(
        candidate_labels.groupBy("k").agg(F.min("group_k").alias("group_k"))
    )
    component_sizes = components.groupBy("group_k").agg(count("*").alias("group_size"))
    return lookup_join(components, component_sizes, ["group_k"]).select(
        "k", "group_k", "group_size"
    )


def transitive_closure(links: DataFrame, key: str, linked_key: str) -> DataFrame:
    """Return all pairs of distinct keys where ``reached_k`` is reachable from ``k``, with the minimum ``hops``.

    Uses path doubling: once all pairs within n hops are known, any new shortest path of up to 2n hops is a path
    of exactly n hops followed by a known one. Each iteration doubles n and materializes only the new pairs.
    """
    edges = links.filter(col(key) != col(linked_key)).select(key, linked_key).distinct()
    deltas = [materialize(edges.toDF("k", "reached_k").withColumn("hops", lit(1)))]
    depth = 1
    while not (frontier := deltas[-1].filter(col("hops") == depth)).isEmpty():
        known_paths = reduce(DataFrame.unionByName, deltas)
        path_prefixes = frontier.select("k", col("reached_k").alias("via"))
        paths = balanced_join(
            path_prefixes, known_paths.withColumnRenamed("k", "via"), ["via"]
        )
        shortest_paths = (
            paths.filter(col("k") != col("reached_k"))
            .groupBy("k", "reached_k")
            .agg((F.min("hops") + depth).alias("hops"))
        )
        deltas.append(
            materialize(
                shortest_paths.join(known_paths, ["k", "reached_k"], "left_anti")
            )
        )
        depth *= 2
    return reduce(DataFrame.unionByName, deltas)


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"])
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "k"))
    degrees = endpoints.groupBy("k").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
