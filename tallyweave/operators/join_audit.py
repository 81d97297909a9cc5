"""Audit the output size and dropped rows of an inner join without running the full join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import lookup_join


def profile_join_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return ``left_rows``, ``right_rows``, ``joined_rows`` and output ``share`` for each key on either side.

    The null key is included, with zero joined rows. Only the key columns are read, and they are partially
    aggregated before the shuffle.
    """
    is_left = col("_is_left")
    tagged_keys = left.select(key, lit(True).alias("_is_left")).unionByName(
        right.select(key, lit(False).alias("_is_left"))
    )
    key_counts = tagged_keys.groupBy(key).agg(
        count_if(is_left).alias("left_rows"), count_if(~is_left).alias("right_rows")
    )
    joined_rows = when(col(key).isNull(), 0).otherwise(
        col("left_rows") * col("right_rows")
    )
    profile = materialize(key_counts.withColumn("joined_rows", joined_rows))
    total = profile.agg(F.sum(col("joined_rows").cast("double"))).scalar()
    return profile.withColumn(
        "share", coalesce(try_divide("joined_rows", total), lit(0.0))
    )


def find_unmatched_rows(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` with no match in ``other``, with a ``reason`` of ``null_key`` or ``no_match``.

    Null keys bypass the join to avoid skew, since they would all hash to the same partition.
    """
    has_key = col(key).isNotNull()
    other_keys = other.select(key).filter(has_key).distinct()
    unmatched = lookup_join(df.filter(has_key), other_keys, [key], "left_anti")
    return unmatched.withColumn("reason", lit("no_match")).unionByName(
        df.filter(~has_key).withColumn("reason", lit("null_key"))
    )


def find_dropped_rows(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the unmatched rows of both tables, tagged by ``side``. Columns missing from a side are null."""
    left_unmatched = find_unmatched_rows(left, right, key).select(
        lit("left").alias("side"), "*"
    )
    right_unmatched = find_unmatched_rows(right, left, key).select(
        lit("right").alias("side"), "*"
    )
    return left_unmatched.unionByName(right_unmatched, allowMissingColumns=True)
