"""Estimate the size of an inner join from summaries of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from tallyweave.operators.joins import coerce_join_keys
from tallyweave.plans.partitioning import merge_group
from tallyweave.plans.sizes import require_positive

# Theta sketches of 2 ** 14 entries put the number of shared keys within about 1% of the number of all keys.
_THETA_PRECISION = 14


def estimate_join_size(
    left: DataFrame, right: DataFrame, key: str, sample_rows: int = 500_000
) -> DataFrame:
    """One row: exact ``left_rows`` and ``right_rows``, estimated ``joined_rows`` and ``joined_keys``.

    Rows with a null key don't count. About ``sample_rows`` rows of each side nominate their keys, and the
    nominated keys are counted exactly on both sides. Each key's pairs are then divided by its chance of
    having been nominated, which makes the sum unbiased. A key that is hot on either side is all but sure to
    be nominated, so skew makes the estimate better, not worse. Only the key columns are read, and only
    sketches and nominated keys are shuffled.
    """
    require_positive("sample_rows", sample_rows)
    left_key, right_key = coerce_join_keys(left, right, key, key)
    left_keys = left.filter(left_key.isNotNull()).select(
        xxhash64(left_key).alias("key")
    )
    right_keys = right.filter(right_key.isNotNull()).select(
        xxhash64(right_key).alias("key")
    )
    keys = left_keys.withColumn("is_left", lit(True)).union(
        right_keys.withColumn("is_left", lit(False))
    )
    left_rows, right_rows, joined_keys = _compute_key_stats(keys)

    left_rate, right_rate = (
        min(1.0, sample_rows / max(1, rows)) for rows in (left_rows, right_rows)
    )
    # Each task adds its number to the seed, so seeds must lie far apart for the samples to be independent.
    nominated = left_keys.sample(left_rate, seed=0).union(
        right_keys.sample(right_rate, seed=2**32)
    )
    counted = (
        keys.join(broadcast(nominated.distinct()), "key", "left_semi")
        .groupBy("key")
        .agg(count_if("is_left").alias("m"), count_if(~col("is_left")).alias("n"))
    )
    chance = 1 - F.pow(lit(1 - left_rate), "m") * F.pow(lit(1 - right_rate), "n")
    pairs = col("m").cast("double") * col("n")
    result = {
        "left_rows": lit(left_rows),
        "right_rows": lit(right_rows),
        "joined_rows": zeroifnull(F.round(F.sum(pairs / chance))),
        "joined_keys": lit(joined_keys),
    }
    return counted.agg(
        *(value.cast("bigint").alias(name) for name, value in result.items())
    )


def _compute_key_stats(keys: DataFrame) -> tuple[int, int, int]:
    partial = (
        keys.select("*", merge_group())
        .groupBy("is_left", "merge_group")
        .agg(
            count("*").alias("rows"),
            theta_sketch_agg("key", _THETA_PRECISION).alias("sketch"),
        )
    )
    sides = col("is_left"), ~col("is_left")
    rows = [zeroifnull(F.sum(when(side, col("rows")))) for side in sides]
    sketches = [
        theta_union_agg(when(side, col("sketch")), _THETA_PRECISION) for side in sides
    ]
    return tuple(
        partial.agg(*rows, theta_sketch_estimate(theta_intersection(*sketches))).first()
    )
