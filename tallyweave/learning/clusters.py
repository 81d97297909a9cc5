"""Cluster articles by their TF-IDF vectors, and evaluate a grouping by the variance it explains."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyweave.learning.factors import column_sums, deterministic_uniform
from tallyweave.learning.weights import TfidfMatrix, compute_tfidf
from tallyweave.plans.scratch import LoopState, materialize, scratch_scope
from tallyweave.sources.filesystem import Location
from tallyweave.sources.publish import new_output_folder

REPORT_FILENAME = "_report.json"

# Reassign only a fraction of articles per iteration, or two similar articles could swap clusters indefinitely.
_REASSIGNMENT_FRACTION = 0.8


def cluster_articles(
    article_counts: DataFrame, articles: DataFrame, output_path: str, k: int = 8
) -> dict[str, float]:
    """Cluster the articles and write the assignments as Parquet to a new directory.

    Topic labels are used only as an evaluation baseline. The gains of the clusters and of the labels are returned
    and also written to ``_report.json`` in the output directory.
    """
    spark = article_counts.sparkSession
    with new_output_folder(spark, output_path) as staging_path, scratch_scope():
        with compute_tfidf(materialize(article_counts)) as tfidf:
            clusters = assign_clusters(tfidf, k)
            clusters.write.parquet(staging_path)
            groups = with_label_groups(clusters, articles, k)
            cluster_gain, label_gain = compute_grouping_gains(
                tfidf, groups, ["cluster_no", "label_no"], k
            )
        report = {"cluster_gain": cluster_gain, "label_gain": label_gain}
        (Location(spark, staging_path) / REPORT_FILENAME).write_text(json.dumps(report))
    return report


def assign_clusters(
    tfidf: TfidfMatrix, k: int = 8, passes: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each ``article_id`` a zero-based ``cluster_no`` by running k-means on the ``compute_tfidf`` matrix.

    Cluster sums are stored in a DataFrame with one row per word. Each iteration moves an article to the cluster
    whose cost it increases least, excluding the article from its current cluster (Hartigan's rule). Otherwise its
    rare words would keep it in its initial cluster. Randomness is derived from hashes of the ID. Stops early once
    no article would change cluster.
    """
    initial_cluster = (
        floor(deterministic_uniform("article_id", lit(seed)) * k)
        .cast("int")
        .alias("cluster_no")
    )
    clusters = LoopState(tfidf.ids.select("article_id", initial_cluster))
    one_hot = array(*((col("cluster_no") == i).cast("double") for i in range(k))).alias(
        "vector"
    )
    with tfidf:
        for iteration in range(passes):
            membership = clusters.table.select("article_id", one_hot)
            cluster_sums = LoopState(tfidf.sums(membership, k))
            best = _best_cluster(
                column_sums(membership, k), column_sums(cluster_sums.table, k, power=2)
            )
            can_reassign = (
                deterministic_uniform("article_id", lit(seed), lit(iteration))
                < _REASSIGNMENT_FRACTION
            )
            scored = tfidf.sums(cluster_sums.table, k).join(
                clusters.table, "article_id"
            )
            assignment = (
                when(can_reassign, best)
                .otherwise(col("cluster_no"))
                .alias("cluster_no")
            )
            clusters.advance(
                scored.select(
                    "article_id",
                    assignment,
                    (best != col("cluster_no")).alias("misplaced"),
                )
            )
            cluster_sums.discard()
            if clusters.table.filter("misplaced").isEmpty():
                break
    return clusters.table.drop("misplaced")


def _best_cluster(sizes: Sequence[float], squared_norms: Sequence[float]) -> Column:
    """Return the cluster whose |s|^2 / n the article increases most, for cluster sum s and size n.

    Expects ``vector`` to hold the article's dot product with each cluster sum.
    """
    candidates = []
    for cluster_no, (size, squared_norm) in enumerate(
        zip(sizes, squared_norms, strict=True)
    ):
        is_member = (col("cluster_no") == cluster_no).cast("double")
        base_size = size - is_member
        dot = col("vector")[cluster_no] - is_member
        base_sq_norm = squared_norm - is_member * (2 * dot + 1)
        gain = (base_sq_norm + 2 * dot + 1) / (base_size + 1) - zeroifnull(
            try_divide(base_sq_norm, base_size)
        )
        candidates.append(
            struct(F.round(gain, 9).alias("gain"), lit(cluster_no).alias("number"))
        )
    return array_max(array(*candidates))["number"]


def with_label_groups(
    assignments: DataFrame, articles: DataFrame, k: int = 8
) -> DataFrame:
    """Add ``label_no``, which indexes the k - 1 most frequent topics and is k - 1 for all other articles."""
    labelled = assignments.join(
        articles.select("article_id", "topic"), "article_id", "left"
    )
    topic_counts = labelled.filter(col("topic").isNotNull()).groupBy("topic").count()
    top_topics = topic_counts.orderBy(desc("count"), "topic").take(k - 1)
    label_exprs = (
        when(col("topic") == row.topic, label_no)
        for label_no, row in enumerate(top_topics)
    )
    return labelled.withColumn("label_no", coalesce(*label_exprs, lit(k - 1))).drop(
        "topic"
    )


def compute_grouping_gains(
    tfidf: TfidfMatrix, groups: DataFrame, group_cols: Sequence[str], k: int
) -> list[float]:
    """Return the cost reduction relative to ``k`` random groups for each of the ``group_cols`` in ``groups``.

    The cost is the sum of squared distances from each article's TF-IDF vector to its group's centroid. For n unit
    vectors with sum s this equals n - |s|^2 / n, so only per-word sums are needed.
    """
    assignments = materialize(groups)
    num_rows = assignments.count()
    if num_rows < 2:
        return [0.0] * len(group_cols)

    def compute_cost(group: Column) -> float:
        sizes = dict(assignments.groupBy(group.alias("group")).count().collect())
        indicators = (
            count_if(group.eqNullSafe(value)).cast("double") for value in sizes
        )
        membership = assignments.groupBy("article_id").agg(
            array(*indicators).alias("vector")
        )
        squared_norms = column_sums(
            tfidf.sums(membership, len(sizes)), len(sizes), power=2
        )
        return num_rows - sum(
            sq_norm / size
            for sq_norm, size in zip(squared_norms, sizes.values(), strict=True)
        )

    with tfidf:
        random_cost = (num_rows - k) / (num_rows - 1) * compute_cost(lit(True))
        return [random_cost - compute_cost(col(group_col)) for group_col in group_cols]
