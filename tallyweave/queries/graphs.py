"""Iterative graph queries over the word graph and the record key graph."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.operators import key_graph, word_graph
from tallyweave.queries.shared_sql import TOKEN_POSITIONS_SQL
from tallyweave.sources.tables import read_table


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's PageRank in the word transition graph after ten iterations."""
    return word_graph.word_graph_rank(read_table(spark, data_dir, "text_lines"))


_RANK_STEP_SQL = """, scores{next} AS MATERIALIZED (
    SELECT word, outflow, size,
        0.15 / size + 0.85 * (coalesce(sum(score) FILTER (outflow IS NULL) OVER (), 0) / size + coalesce(inflow, 0))
            AS score
    FROM scores{now} LEFT JOIN (
        SELECT w1 AS word, sum(score * cnt / outflow) AS inflow FROM steps JOIN scores{now} ON w0 = word GROUP BY w1
    ) USING (word)
)"""

WORD_GRAPH_RANK_SQL = f"""
WITH steps AS MATERIALIZED (
    SELECT w0, w1, count(*) AS cnt FROM {TOKEN_POSITIONS_SQL} GROUP BY ALL
), scores0 AS MATERIALIZED (
    SELECT w0 AS word, sum(cnt) FILTER (w1 IS NOT NULL) AS outflow, count(*) OVER () AS size, 1 / size AS score
    FROM steps GROUP BY w0
){"".join(_RANK_STEP_SQL.format(now=step, next=step + 1) for step in range(10))}
SELECT word, score FROM scores10
"""


def linked_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record key with the minimum key and size of its connected component in the ``ref_k`` graph."""
    return key_graph.connected_components(
        read_table(spark, data_dir, "right_records"), "k", "ref_k"
    )


LINKED_KEY_GROUPS_SQL = """
WITH RECURSIVE links AS (
    SELECT k, ref_k AS other FROM right_records UNION SELECT ref_k, k FROM right_records
), offers (k, group_k) AS (
    SELECT k, k FROM links WHERE k IS NOT NULL
    UNION SELECT other, group_k FROM offers JOIN links USING (k) WHERE other > group_k
)
SELECT k, min(group_k) AS group_k, count(*) OVER (PARTITION BY min(group_k)) AS group_size FROM offers GROUP BY k
"""


def key_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all keys reachable from each record key through ``ref_k``, with the minimum hop count."""
    return key_graph.transitive_closure(
        read_table(spark, data_dir, "right_records"), "k", "ref_k"
    )


KEY_REACHABILITY_SQL = """
WITH RECURSIVE paths (k, reached_k, hops) USING KEY (k, reached_k) AS (
    SELECT DISTINCT k, ref_k, 1 FROM right_records WHERE k <> ref_k
    UNION ALL
    SELECT DISTINCT paths.k, step.ref_k, paths.hops + 1
    FROM paths
    JOIN right_records AS step ON step.k = paths.reached_k AND step.ref_k <> paths.k
    ANTI JOIN recurring.paths AS known ON known.k = paths.k AND known.reached_k = step.ref_k
)
FROM paths
"""
