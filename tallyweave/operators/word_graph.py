"""Weighted PageRank over the word transition graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from tallyweave.operators.sequences import with_next_words
from tallyweave.plans.resident import Resident
from tallyweave.plans.scratch import LoopState, keeps_only_result, materialize
from tallyweave.plans.skew import lookup_join


@keeps_only_result
def word_graph_rank(
    lines: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each ``word`` with its PageRank ``score`` after a fixed number of iterations. Scores sum to 1.

    Edges link each word to its successors and are weighted by bigram frequency. Dangling nodes (words with no
    successor) distribute their score uniformly. Words get integer IDs and the edges are shuffled once, so each
    iteration shuffles and writes only an ID and a score per word.
    """
    transitions = with_next_words(lines, 1).toDF("word", "follower")
    transitions = materialize(
        transitions.groupBy("word", "follower").agg(count("*").alias("cnt"))
    )
    out_weight = F.sum(when(col("follower").isNotNull(), col("cnt"))).alias("outflow")
    # Negative IDs mark dangling nodes.
    row_id = monotonically_increasing_id()
    node_id = when(col("outflow").isNull(), -1 - row_id).otherwise(row_id)
    nodes = materialize(
        transitions.groupBy("word").agg(out_weight).withColumn("node", node_id)
    )
    num_nodes = max(1, nodes.count())

    # Scores have a mean of 1 during iteration and are normalized by the node count at the end.
    scores = LoopState(nodes.select("node", lit(1.0).alias("score")))
    with Resident(_build_transition_edges(transitions, nodes), "node") as edges:
        for _ in range(iterations):
            contributions = edges.join(scores.table).select(
                "target", col("score") * col("share")
            )
            inflows = scores.table.select("node", lit(0.0).alias("inflow")).union(
                contributions
            )
            dangling_mass = (
                scores.table.filter(col("node") < 0)
                .agg(zeroifnull(F.sum("score")))
                .scalar()
            )
            score = 1 - damping + damping * (dangling_mass / num_nodes + col("inflow"))
            inflow_totals = inflows.groupBy("node").agg(F.sum("inflow").alias("inflow"))
            scores.advance(inflow_totals.select("node", score.alias("score")))
    return nodes.join(scores.table, "node").select(
        "word", (col("score") / num_nodes).alias("score")
    )


def _build_transition_edges(transitions: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build edges from ``node`` to ``target``, with the transition probability in ``share``."""
    out_edges = lookup_join(
        transitions.filter(col("follower").isNotNull()), nodes, ["word"]
    )
    out_edges = materialize(
        out_edges.select(
            "node", "follower", (col("cnt") / col("outflow")).alias("share")
        )
    )
    targets = nodes.select("word", "node").toDF("follower", "target")
    return materialize(lookup_join(out_edges, targets, ["follower"]).drop("follower"))
