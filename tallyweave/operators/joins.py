"""Inner equi-joins of two large tables.

A key with m left rows and n right rows produces m * n output rows, including duplicates. Null keys never match,
and unmatched rows are dropped.

With only ``on``, the output has the join keys once, followed by the remaining left and right columns. With
``right_on``, it has all left columns followed by all right columns. Duplicate column names are rejected. Integer
keys of different widths are compared numerically; any other key type mismatch is rejected, because Spark's
implicit casting would match the string ``01`` with the number 1.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, lit, sequence, unix_seconds
from pyspark.sql.types import IntegralType, TimestampNTZType, TimestampType

from tallyweave.functions.clock import wall_seconds
from tallyweave.functions.columns import column, get_column_type, filter_not_null
from tallyweave.plans.partitioning import hash_repartition
from tallyweave.plans.prefilter import prefilter_by_keys
from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import balanced_join, sample_fraction

Keys = str | Sequence[str]


def inner_join(
    left: DataFrame, right: DataFrame, on: Keys, right_on: Keys | None = None
) -> DataFrame:
    """Inner join two tables, broadcasting one side if it is small and salting hot keys otherwise."""
    return _validate_and_join(left, right, on, right_on, balanced_join)


def make_stream_static_join(
    static_df: DataFrame, on: Keys
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins each micro-batch to a static table, with ``inner_join`` semantics.

    The static keys are sampled only once. If the table is large, only rows that may match the batch are shuffled.
    """
    key_names = normalize_key_names(on)
    fraction = sample_fraction(static_df.sparkSession)
    static_sample = materialize(
        static_df.select(*map(column, key_names)).sample(fraction, seed=2**32)
    )

    def join_batch(
        batch: DataFrame, candidates: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        return balanced_join(
            batch,
            candidates,
            keys,
            (batch.sample(fraction, seed=0), static_sample.toDF(*keys)),
        )

    return lambda batch: _validate_and_join(
        batch, prefilter_by_keys(static_df, batch, key_names), on, None, join_batch
    )


def inner_join_partitioned(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    num_partitions: int,
    right_on: Keys | None = None,
    in_memory: str | None = None,
) -> DataFrame:
    """Return the same rows as ``inner_join``, using a sort-merge join with exactly ``num_partitions`` partitions.

    All output rows for a key are in one partition. A hot key therefore slows down its task, which spills its
    sort to disk and streams its output; ``inner_join`` salts such keys instead.

    If every partition of one side is known to fit in memory, set ``in_memory`` to "left" or "right". That side
    becomes the build side of a shuffle hash join, and neither side is sorted.
    """
    if in_memory not in (None, "left", "right"):
        raise ValueError(
            f"in_memory must be 'left', 'right' or None, not {in_memory!r}"
        )

    def repartition_and_join(
        left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        left_df = hash_repartition(filter_not_null(left_df, keys), num_partitions, keys)
        right_df = hash_repartition(
            filter_not_null(right_df, keys), num_partitions, keys
        )
        if in_memory == "right":
            return left_df.join(right_df.hint("shuffle_hash"), list(keys))
        return left_df.hint("shuffle_hash" if in_memory else "merge").join(
            right_df, list(keys)
        )

    return _validate_and_join(left, right, on, right_on, repartition_and_join)


def inner_join_unsalted(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Return the same rows as ``inner_join`` without salting, so identically bucketed tables aren't shuffled."""
    return _validate_and_join(
        left,
        right,
        on,
        None,
        lambda left_df, right_df, keys: left_df.join(right_df, list(keys)),
    )


def inner_join_within(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    left_time: str,
    right_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Return the ``inner_join`` rows whose timestamps differ by at most ``tolerance``. Null timestamps never match.

    Timestamps are binned into intervals of twice the tolerance, and the bin is added to the join key. Each right
    row is replicated to the two bins it can match, so rows of a hot key are compared only with rows close in time.
    """
    time_type = get_column_type(left, left_time)
    if time_type != get_column_type(right, right_time) or time_type not in (
        TimestampType(),
        TimestampNTZType(),
    ):
        raise ValueError(
            f"{left_time} and {right_time} must be timestamps of the same type"
        )
    if tolerance < timedelta(0):
        raise ValueError("tolerance can't be negative")
    to_seconds = unix_seconds if time_type == TimestampType() else wall_seconds
    bin_seconds = max(1, math.ceil(2 * tolerance.total_seconds()))

    def to_bin(timestamp: Column) -> Column:
        return floor(to_seconds(timestamp) / bin_seconds)

    earliest = column(right_time) - lit(tolerance)
    latest = column(right_time) + lit(tolerance)
    left_binned = left.withColumn("_slot", to_bin(column(left_time)))
    right_binned = right.withColumn(
        "_slot", explode(sequence(to_bin(earliest), to_bin(latest)))
    )
    candidates = inner_join(
        left_binned, right_binned, [*normalize_key_names(on), "_slot"]
    )
    return candidates.filter(column(left_time).between(earliest, latest)).drop("_slot")


def normalize_key_names(keys: Keys) -> list[str]:
    """Convert a column name or a sequence of names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def coerce_join_keys(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> tuple[Column, Column]:
    """Return both join key columns with a common type, raising ``ValueError`` if they are incompatible."""
    left_type = get_column_type(left, left_key)
    right_type = get_column_type(right, right_key)
    if left_type.simpleString() == right_type.simpleString():
        return column(left_key), column(right_key)
    if isinstance(left_type, IntegralType) and isinstance(right_type, IntegralType):
        return column(left_key).cast("bigint"), column(right_key).cast("bigint")
    raise ValueError(
        f"can't match {left_key} ({left_type.simpleString()}) with {right_key} ({right_type.simpleString()})"
    )


def _validate_and_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    right_on: Keys | None,
    join_fn: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Validate column names and key types, align the join keys, apply ``join_fn`` and select the output columns."""
    left_keys = normalize_key_names(on)
    right_keys = left_keys if right_on is None else normalize_key_names(right_on)
    if not left_keys or len(left_keys) != len(right_keys):
        raise ValueError("both sides need the same number of key columns, at least one")
    coerced_keys = [
        coerce_join_keys(left, right, *names) for names in zip(left_keys, right_keys)
    ]
    left_exprs, right_exprs = zip(*coerced_keys)
    key_aliases = [f"_key{i}" for i in range(len(left_keys))]

    output_keys = left_keys if right_on is None else []
    left_cols = left.drop(*output_keys).columns
    right_cols = right.drop(*output_keys).columns
    name_counts = Counter(
        name.lower() for name in [*output_keys, *left_cols, *right_cols]
    )
    duplicate_names = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicate_names:
        raise ValueError(
            f"both sides have columns named {', '.join(duplicate_names)}; rename them on one side"
        )

    def alias_keys(
        df: DataFrame, key_exprs: Sequence[Column], cols: list[str]
    ) -> DataFrame:
        return df.select(
            *(expr.alias(name) for expr, name in zip(key_exprs, key_aliases)),
            *map(column, cols),
        )

    joined = join_fn(
        alias_keys(left, left_exprs, left_cols),
        alias_keys(right, right_exprs, right_cols),
        key_aliases,
    )
    restored_keys = [
        col(name).alias(key) for name, key in zip(key_aliases, output_keys)
    ]
    return joined.select(*restored_keys, *map(column, [*left_cols, *right_cols]))
