"""Join co-bucketed tables and aggregate the joined pairs per key."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tallyweave.functions.columns import get_column_type
from tallyweave.plans.ranking import with_running_total
from tallyweave.plans.skew import find_hot_keys

# Parquet only skips a value's row groups if the filter excludes that value with a separate predicate.
_MAX_INLINED_KEYS = 16


def join_buckets(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two tables from ``read_buckets``. Neither the join nor a later grouping by ``key`` needs a shuffle."""
    if get_column_type(left, key) != get_column_type(right, key):
        raise ValueError(
            f"buckets match only if {key} has the same type in both tables"
        )
    return left.hint("merge").join(right, key)


def summarize_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    codes: tuple[str, str],
    times: tuple[str, str],
) -> DataFrame:
    """Return the ``pairs``, ``same_code`` and ``left_first`` counts for each matched key of two bucketed tables.

    ``codes`` and ``times`` each name a left and a right column. ``same_code`` counts pairs with equal codes, and
    ``left_first`` those whose left ``timestamp_ntz`` is strictly earlier. Comparisons with null are not counted.

    Non-skewed keys are joined and aggregated within their buckets. A hot key would make its bucket a straggler and
    may have too many pairs to generate, so its three metrics are derived from row counts instead.
    """
    left = left.select(key, codes[0], times[0])
    right = right.select(key, codes[1], times[1])
    hot_keys = find_hot_keys(left, right, [key])[key].to_pylist()
    if not hot_keys:
        return _summarize_with_join(left, right, key)
    is_hot = col(key).isin(hot_keys)
    is_non_hot = reduce(
        and_, (col(key) != hot_key for hot_key in hot_keys[:_MAX_INLINED_KEYS]), ~is_hot
    )
    non_hot_summary = _summarize_with_join(
        left.filter(is_non_hot), right.filter(is_non_hot), key
    )
    return non_hot_summary.unionByName(
        _summarize_with_counts(left.filter(is_hot), right.filter(is_hot), key)
    )


def _summarize_with_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    pairs = join_buckets(
        left.toDF(key, "left_code", "left_time"),
        right.toDF(key, "right_code", "right_time"),
        key,
    )
    return pairs.groupBy(key).agg(
        count("*").alias("pairs"),
        count_if(col("left_code") == col("right_code")).alias("same_code"),
        count_if(col("left_time") < col("right_time")).alias("left_first"),
    )


def _summarize_with_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    combined = (
        left.select("*", lit(True))
        .union(right.select("*", lit(False)))
        .toDF(key, "code", "time", "is_left")
    )
    count_exprs = [count_if("is_left").alias("m"), count_if(~col("is_left")).alias("n")]
    left_count, right_count = col("m"), col("n")

    counts_by_code = combined.groupBy(key, "code").agg(*count_exprs)
    totals = counts_by_code.groupBy(key).agg(
        (F.sum(left_count) * F.sum(right_count)).alias("pairs"),
        F.sum(when(col("code").isNotNull(), left_count * right_count)).alias(
            "same_code"
        ),
    )

    counts_by_time = (
        combined.filter(col("time").isNotNull()).groupBy(key, "time").agg(*count_exprs)
    )
    running_totals = with_running_total(counts_by_time, key, "time", "m", "left_so_far")
    left_first_counts = running_totals.groupBy(key).agg(
        F.sum((col("left_so_far") - left_count) * right_count).alias("left_first")
    )
    return (
        totals.filter(col("pairs") > 0)
        .join(left_first_counts, key, "left")
        .fillna(0, ["same_code", "left_first"])
    )
