"""Sorting, ranking and window operations that avoid moving a whole table or group into a single partition."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from tallyweave.plans.scratch import materialize
from tallyweave.plans.sizes import require_positive
from tallyweave.plans.skew import row_salt

Ordering = Sequence[Column | str]


def sort_globally(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Sort ``df`` globally. Unlike ``orderBy``, this salts ties so that a hot sort key can span partitions."""
    salted = df.withColumn("_tie", row_salt(df))
    return (
        salted.repartitionByRange(*order_by, "_tie")
        .drop("_tie")
        .sortWithinPartitions(*order_by)
    )


def with_position(sorted_df: DataFrame, output_col: str = "pos") -> DataFrame:
    """Add a 1-based, 64-bit global row number to an already sorted DataFrame.

    Rows are numbered within each partition, then offset by the row count of the preceding partitions. The
    numbered rows are materialized first, because Spark resamples range boundaries each time a sort runs.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    numbered = materialize(sorted_df.withColumns(position_cols))
    # Safe to collect: there is one row per partition, regardless of table size.
    partition_stats = numbered.groupBy("_range").agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    partition_stats = partition_stats.toArrow().sort_by("_range")
    offsets = pc.subtract(
        pc.cumulative_sum(partition_stats["_rows"]), partition_stats["_last"]
    )
    offsets_df = sorted_df.sparkSession.createDataFrame(
        partition_stats.select(["_range"]).append_column("_shift", offsets)
    )
    return (
        numbered.join(broadcast(offsets_df), "_range")
        .withColumn(output_col, col("_serial") + col("_shift"))
        .drop("_range", "_serial", "_shift")
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``pos``.

    For ``k`` up to 1,000, Spark keeps only the top ``k`` rows per group in each input partition before the
    shuffle, so a skewed group doesn't overload the task that ranks it.
    """
    require_positive("k", k)
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("pos", position).filter(col("pos") <= k)


def with_band_offset(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over all rows with a lower ``band`` in the same non-null group."""
    window = (
        Window.partitionBy(group_col)
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    band_totals = df.groupBy(group_col, "band").agg(F.sum(value_col).alias(value_col))
    offsets = band_totals.select(
        group_col, "band", F.sum(value_col).over(window).alias(output_col)
    )
    return df.join(
        offsets.filter(col(output_col).isNotNull()), [group_col, "band"], "left"
    ).fillna(0, [output_col])


def with_running_total(
    df: DataFrame, group_col: str, order_by: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the running total of ``value_col`` within each non-null group, including the current row.

    Rows are range-partitioned, and each partition's running total is offset by the group's total in the
    preceding partitions. This distributes a large group across tasks.
    """
    partitioned = materialize(
        df.repartitionByRange(group_col, order_by).withColumn(
            "band", spark_partition_id()
        )
    )
    window = (
        Window.partitionBy(group_col, "band")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = with_band_offset(partitioned, group_col, value_col, output_col)
    return with_offsets.withColumn(
        output_col, col(output_col) + F.sum(value_col).over(window)
    ).drop("band")


def with_previous_non_null(
    df: DataFrame, group_col: str, order_by: Ordering, value_col: str, output_col: str
) -> DataFrame:
    """Add the last non-null ``value_col`` from the preceding rows of each non-null group, or null if there is none.

    Ties are ordered arbitrarily. As in ``with_running_total``, a large group is distributed across tasks. Each
    partition's last non-null value is carried forward to later partitions.
    """
    position_cols = {
        "_band": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    partitioned = materialize(
        sort_globally(df, [group_col, *order_by]).withColumns(position_cols)
    )

    def lag_non_null(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(value_col, ignorenulls=True).over(window)

    last_value = max_by(
        value_col, when(col(value_col).isNotNull(), col("_serial"))
    ).alias(value_col)
    per_partition = partitioned.groupBy(group_col, "_band").agg(last_value)
    carryover = per_partition.select(
        group_col, "_band", lag_non_null("_band", group_col).alias("_handed_on")
    ).dropna()
    previous = coalesce(lag_non_null("_serial", group_col, "_band"), "_handed_on")
    return (
        partitioned.join(carryover, [group_col, "_band"], "left")
        .withColumn(output_col, previous)
        .drop(*position_cols, "_handed_on")
    )
