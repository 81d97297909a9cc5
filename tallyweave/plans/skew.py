"""Skew-aware equi-joins that distribute hot keys across tasks by salting.

Adaptive query execution splits a skewed partition only when both inputs come directly from a shuffle. It also
measures skew in input bytes, so it misses keys with high join fan-out. These joins detect hot keys first and
salt them. Sampling affects only partitioning: all rows are still processed, and the result matches a plain
join regardless of the sample.

Hot key detection requires an extra scan of the key columns, so expensive inputs should be materialized.
If one side is small enough to broadcast, there is no shuffle and sampling is skipped.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
)
from pyspark.sql.types import AtomicType, VariantType

from tallyweave.functions.columns import column, filter_not_null
from tallyweave.plans.scratch import materialize
from tallyweave.plans.sizes import fits_broadcast, shuffle_partitions

PAIRS_PER_TASK_SETTING = "spark.tallyweave.join.pairsPerTask"
DEFAULT_PAIRS_PER_TASK = 250_000
# Caps the broadcast hot key list. Any key past the cap has under 1/10,000 of the work and is joined unsalted.
MAX_HOT_KEYS = 10_000

_SAMPLED_ROWS_PER_TASK = 2_500
_CELLS_PER_PARTITION = 4
_HEAD_WORDS, _HEAD_WORD_BYTES = 500_000, 40
_LEFT_WAYS = "_left_ways"
_RIGHT_WAYS = "_right_ways"
_CELL = "_cell"


def pairs_per_task(spark: SparkSession) -> int:
    """Return the maximum number of joined rows that one task should produce for a single key."""
    return int(spark.conf.get(PAIRS_PER_TASK_SETTING, str(DEFAULT_PAIRS_PER_TASK)))


def sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect keys that exceed ``pairs_per_task``."""
    return min(1.0, _SAMPLED_ROWS_PER_TASK / pairs_per_task(spark))


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    samples: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Inner join on ``keys``, handling skew on either or both sides.

    Callers that already scan both sides can pass ``samples`` of them, drawn at ``sample_fraction``.
    """
    if fits_broadcast(right) or fits_broadcast(left):
        return left.join(right, list(keys))
    hot_keys = (
        find_hot_keys(left, right, keys)
        if samples is None
        else _find_hot_keys_in_samples(*samples, keys)
    )
    return salted_join(left, right, keys, hot_keys)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Join skewed ``facts`` to a lookup table with few rows per key (inner, left, left_semi or left_anti).

    Null keys aren't salted, so handle them separately if the join would retain them. If there are known to be no
    hot keys, set ``max_hot_keys`` to 0 to avoid an extra scan of ``facts``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup can't be a {how} join")
    if fits_broadcast(lookup):
        return facts.join(lookup, list(keys), how)
    return salted_join(
        facts, lookup, keys, find_hot_keys(facts, None, keys, max_hot_keys), how
    )


def join_word_totals(
    facts: DataFrame, totals: DataFrame, key: str, total: str
) -> DataFrame:
    """Inner join ``facts`` to ``totals``, which has one row per word (``key``) with its frequency (``total``).

    A few frequent words account for most fact rows. Their totals are broadcast, so only the long tail is shuffled.
    The broadcast size is bounded: at most N words can each have 1/N of the sum, and only short words are included.
    ``totals`` is materialized eagerly. A word's fact row count is assumed not to exceed its total, so hot key
    detection runs only if a total in the tail could exceed ``pairs_per_task``.
    """
    is_short = octet_length(key) <= _HEAD_WORD_BYTES
    observation = Observation()
    metrics = F.sum(total).alias("sum"), F.max(when(~is_short, col(total))).alias(
        "most_of_long_word"
    )
    totals = materialize(totals.observe(observation, *metrics))
    if fits_broadcast(totals):
        return facts.join(totals, key)
    threshold = (observation.get["sum"] or 0) / _HEAD_WORDS
    should_broadcast = (col(total) >= threshold) & is_short
    top_totals = broadcast(totals.filter(should_broadcast))
    # Use a left join to reuse the broadcast. An anti join would trigger a second one with only the key column.
    tail_facts = (
        facts.join(top_totals, key, "left")
        .filter(top_totals[total].isNull())
        .select(*map(column, facts.columns))
    )
    may_be_hot = max(
        threshold, observation.get["most_of_long_word"] or 0
    ) > pairs_per_task(facts.sparkSession)
    tail = lookup_join(
        tail_facts,
        totals.filter(~should_broadcast),
        [key],
        max_hot_keys=MAX_HOT_KEYS if may_be_hot else 0,
    )
    return facts.join(top_totals, key).unionByName(tail)


def find_hot_keys(
    left: DataFrame,
    right: DataFrame | None,
    keys: Sequence[str],
    max_hot_keys: int = MAX_HOT_KEYS,
) -> pa.Table:
    """Return the keys estimated to exceed ``pairs_per_task``, with the number of salt buckets for each side.

    If ``right`` is None, each key is assumed to match one row and only the left side is split.
    """
    fraction = sample_fraction(left.sparkSession)
    right_sample = (
        None if right is None else right.select(*keys).sample(fraction, seed=2**32)
    )
    return _find_hot_keys_in_samples(
        left.select(*keys).sample(fraction, seed=0), right_sample, keys, max_hot_keys
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: pa.Table,
    how: str = "inner",
) -> DataFrame:
    """Join on ``keys``, splitting each of ``hot_keys`` into a grid of left by right salt buckets.

    Each row is assigned to one bucket on its own side and replicated for every bucket on the other, so each pair
    is joined in exactly one cell, with ID ``left_bucket * right_buckets + right_bucket``. Other keys use one cell.
    """
    if hot_keys.num_rows == 0:
        return left.join(right, list(keys), how)
    hot_keys_df = broadcast(left.sparkSession.createDataFrame(hot_keys))
    left_buckets, right_buckets = (
        coalesce(col(name), lit(1)) for name in (_LEFT_WAYS, _RIGHT_WAYS)
    )

    def salt_rows(
        df: DataFrame,
        buckets: Column,
        stride: Column,
        copies: Column,
        copy_stride: Column,
    ) -> DataFrame:
        first_cell = when(buckets > 1, pmod(row_salt(df), buckets) * stride).otherwise(
            0
        )
        cell_ids = sequence(
            col(_CELL), col(_CELL) + (copies - 1) * copy_stride, copy_stride
        )
        salted = df.join(hot_keys_df, list(keys), "left").withColumn(_CELL, first_cell)
        return salted.withColumn(_CELL, explode(cell_ids)).drop(_LEFT_WAYS, _RIGHT_WAYS)

    salted_left = salt_rows(left, left_buckets, right_buckets, right_buckets, lit(1))
    salted_right = salt_rows(right, right_buckets, lit(1), left_buckets, right_buckets)
    return salted_left.join(salted_right, [*keys, _CELL], how).drop(_CELL)


def find_hot_values(sample: DataFrame, key: Column) -> pa.Table:
    """Return the values of ``key`` with too many rows for one task, based on a sample drawn at ``sample_fraction``."""
    return _find_hot_keys_in_samples(sample.select(key.alias("_hot")), None, ["_hot"])


def with_salt(df: DataFrame, key: Column, hot_values: pa.Table) -> DataFrame:
    """Add a ``salt`` column that splits the values of ``key`` from ``find_hot_values``. It is null for other rows."""
    if hot_values.num_rows == 0:
        return df.withColumn("salt", lit(None).cast("bigint"))
    joined = df.join(
        broadcast(df.sparkSession.createDataFrame(hot_values)),
        key == col("_hot"),
        "left",
    )
    return joined.withColumn("salt", pmod(row_salt(df), _LEFT_WAYS)).drop(
        *hot_values.column_names
    )


def row_salt(df: DataFrame) -> Column:
    """Return a salt expression that distributes rows with the same key.

    The salt is a hash of the row's values plus its input partition ID, so even exact duplicates are distributed
    round-robin by partition. It is independent of row order, so a task retried after executor loss produces the
    same salts.
    """
    hashable_cols = [
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    return F.hash(lit(0), *hashable_cols).cast("bigint") + spark_partition_id()


def _find_hot_keys_in_samples(
    left_sample: DataFrame,
    right_sample: DataFrame | None,
    keys: Sequence[str],
    max_hot_keys: int = MAX_HOT_KEYS,
) -> pa.Table:
    spark = left_sample.sparkSession
    sampled_keys = left_sample.select(*keys, lit(True).alias("_is_left"))
    if right_sample is not None:
        sampled_keys = sampled_keys.union(right_sample.select(*keys, lit(False)))

    def estimate_rows(side_filter: Column) -> Column:
        # Every sampled key appears at least once, however rare it is, so scale up only the additional occurrences.
        return 1 + greatest(count_if(side_filter) - 1, lit(0)) / sample_fraction(spark)

    is_left = col("_is_left")
    left_rows = col("_left_rows")
    right_rows = col("_right_rows")
    per_key = filter_not_null(sampled_keys, keys).groupBy(*keys)
    counts = per_key.agg(
        estimate_rows(is_left).alias("_left_rows"),
        estimate_rows(~is_left).alias("_right_rows"),
    )
    num_tasks = left_rows * right_rows / pairs_per_task(spark)
    num_cells = ceil(
        least(num_tasks, lit(_CELLS_PER_PARTITION * shuffle_partitions(spark)))
    )
    # Equal bucket sizes on both sides minimize row replication for a given number of cells.
    left_buckets = least(num_cells, ceil(sqrt(num_cells * left_rows / right_rows)))
    grid_cols = [
        left_buckets.alias(_LEFT_WAYS),
        ceil(num_cells / left_buckets).alias(_RIGHT_WAYS),
    ]
    return (
        counts.filter(num_tasks > 1)
        .orderBy(num_tasks.desc())
        .limit(max_hot_keys)
        .select(*keys, *grid_cols)
        .toArrow()
    )
