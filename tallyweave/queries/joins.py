"""Inner joins and join diagnostics for the left and right records."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, spark_partition_id

from tallyweave.jobs.partition_sweep import RESULT_COLUMNS, sweep_partitions
from tallyweave.operators import join_audit, joins, versions
from tallyweave.operators.bucket_join import summarize_pairs
from tallyweave.operators.join_chain import roll_up
from tallyweave.plans.scratch import new_scratch_path
from tallyweave.sources.publish import publish_table
from tallyweave.sources.shards import read_buckets, write_buckets
from tallyweave.sources.tables import read_table


def _read_join_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    left = read_table(spark, data_dir, "left_records").select("k", "lv")
    return left, read_table(spark, data_dir, "right_records").select("k", "rv")


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the left and right records on ``k``."""
    return joins.inner_join(*_read_join_inputs(spark, data_dir), "k")


INNER_JOIN_SQL = "SELECT k, lv, rv FROM left_records JOIN right_records USING (k)"


def inner_join_two_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join on a composite key whose second column has a different name and integer width on each side."""
    left = read_table(spark, data_dir, "left_records").select("k", "lsub", "lv")
    right = read_table(spark, data_dir, "right_records").select(
        col("k").alias("right_k"), "rsub", "rv"
    )
    return joins.inner_join(
        left, right, ["k", "lsub"], right_on=["right_k", "rsub"]
    ).drop("right_k")


INNER_JOIN_TWO_KEYS_SQL = """
SELECT k, lsub, lv, rsub, rv FROM left_records JOIN right_records USING (k) WHERE lsub = rsub
"""


def inner_join_within_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join records with equal keys and timestamps at most an hour apart, without generating all pairs of a hot key."""
    left = read_table(spark, data_dir, "left_records").select("k", "lv", "left_at")
    right = read_table(spark, data_dir, "right_records").select("k", "rv", "right_at")
    return joins.inner_join_within(
        left, right, "k", "left_at", "right_at", timedelta(hours=1)
    )


INNER_JOIN_WITHIN_HOUR_SQL = """
SELECT k, lv, left_at, rv, right_at
FROM left_records JOIN right_records USING (k)
WHERE left_at BETWEEN right_at - INTERVAL 1 HOUR AND right_at + INTERVAL 1 HOUR
"""


def inner_join_partitioned(
    spark: SparkSession, data_dir: str, num_partitions: int = 12
) -> DataFrame:
    """Run the inner join with ``num_partitions`` partitions and add each row's partition ID as ``shard``."""
    joined = joins.inner_join_partitioned(
        *_read_join_inputs(spark, data_dir), "k", num_partitions
    )
    return joined.withColumn("shard", spark_partition_id())


def join_partition_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the inner join at 1, 2, 4, 8 and 12 partitions and return each run's output metrics."""
    report = sweep_partitions(
        *_read_join_inputs(spark, data_dir), "k", new_scratch_path(spark, "sweep")
    )
    return report.select(col("num_partitions").cast("int"), *RESULT_COLUMNS)


JOIN_PARTITION_SWEEP_SQL = f"""
SELECT unnest([1, 2, 4, 8, 12]) AS num_partitions, count(*) AS joined_rows, count(DISTINCT k) AS joined_keys,
    (coalesce(sum(strlen(lv)), 0) + coalesce(sum(strlen(rv)), 0))::BIGINT AS payload_bytes
FROM ({INNER_JOIN_SQL})
"""


def presharded_join(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Write both tables to matching sorted buckets, then join and aggregate by key without another shuffle."""

    def bucket_table(table_name: str) -> DataFrame:
        path = new_scratch_path(spark, table_name)
        write_buckets(read_table(spark, data_dir, table_name), path, "k", shards)
        return read_buckets(spark, path)

    left = bucket_table("left_records")
    right = bucket_table("right_records")
    summary = summarize_pairs(
        left, right, "k", codes=("lsub", "rsub"), times=("left_at", "right_at")
    )
    return summary.withColumnRenamed("same_code", "same_sub")


PRESHARDED_JOIN_SQL = """
SELECT k, count(*) AS pairs, count(*) FILTER (lsub = rsub) AS same_sub,
    count(*) FILTER (left_at < right_at) AS left_first
FROM left_records JOIN right_records USING (k)
GROUP BY k
"""


def join_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key's output row count to identify hot keys before running the join."""
    return join_audit.profile_join_keys(*_read_join_inputs(spark, data_dir), "k")


JOIN_KEY_PROFILE_SQL = """
WITH sides AS (
    SELECT k, count(l) AS left_rows, count(r) AS right_rows, if(k IS NULL, 0, count(l) * count(r)) AS joined_rows
    FROM (SELECT k, 1 AS l FROM left_records UNION ALL BY NAME SELECT k, 1 AS r FROM right_records)
    GROUP BY k
)
SELECT *, coalesce(joined_rows / nullif(sum(joined_rows) OVER (), 0), 0)::DOUBLE AS share FROM sides
"""


def join_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from either side that the inner join drops, with the reason for each."""
    dropped = join_audit.find_dropped_rows(*_read_join_inputs(spark, data_dir), "k")
    return dropped.select("side", "k", coalesce("lv", "rv").alias("payload"), "reason")


JOIN_DROPPED_ROWS_SQL = """
SELECT *, if(k IS NULL, 'null_key', 'no_match') AS reason
FROM (
    SELECT 'left' AS side, k, lv AS payload FROM left_records ANTI JOIN right_records USING (k)
    UNION ALL SELECT 'right', k, rv FROM right_records ANTI JOIN left_records USING (k)
)
"""


def join_chain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join line items to orders, customers and nations, and aggregate by nation and market segment."""
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    customers = read_table(spark, data_dir, "customer").select(
        "c_custkey", "c_nationkey", "c_mktsegment"
    )
    nations = read_table(spark, data_dir, "nation").select("n_nationkey", "n_name")
    # Orders, customers and nations have unique keys, so the joins don't fan out and each order is counted once.
    per_order = (
        read_table(spark, data_dir, "lineitem")
        .groupBy("l_orderkey")
        .agg(
            count("*").alias("line_rows"),
            lit(1).alias("order_count"),
            F.sum("l_extendedprice").alias("amount"),
        )
    )
    sum_cols = ["line_rows", "order_count", "amount"]
    per_customer = roll_up(per_order, "l_orderkey", orders, "o_orderkey", sum_cols)
    per_segment = roll_up(per_customer, "o_custkey", customers, "c_custkey", sum_cols)
    per_nation_segment = roll_up(
        per_segment, "c_nationkey", nations, "n_nationkey", sum_cols
    )
    return per_nation_segment.select("n_name", "c_mktsegment", *sum_cols)


JOIN_CHAIN_TOTALS_SQL = """
SELECT n_name, c_mktsegment, count(*) AS line_rows, count(DISTINCT o_orderkey) AS order_count,
    sum(l_extendedprice) AS amount
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
GROUP BY ALL
"""


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each left record to the version of its key that was valid at its timestamp, using a stored history table."""
    changes = read_table(spark, data_dir, "right_records").select("k", "rv", "right_at")
    history = publish_table(
        versions.version_history(changes, "k", "right_at"),
        new_scratch_path(spark, "versions"),
    )
    records = read_table(spark, data_dir, "left_records").select("k", "lv", "left_at")
    return versions.join_as_of(records, history, "k", "left_at")


POINT_IN_TIME_JOIN_SQL = """
WITH history AS (
    SELECT k, max(rv) AS rv, right_at AS valid_from, lead(right_at) OVER (PARTITION BY k ORDER BY right_at) AS valid_to
    FROM right_records WHERE right_at IS NOT NULL GROUP BY k, right_at
)
SELECT k, lv, left_at, rv, valid_from, valid_to
FROM left_records JOIN history USING (k)
WHERE left_at >= valid_from AND (valid_to IS NULL OR left_at < valid_to)
"""
