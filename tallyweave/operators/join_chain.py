"""Roll up aggregates through a chain of inner joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def roll_up(
    totals: DataFrame,
    key: str,
    parent: DataFrame,
    parent_key: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Join ``totals`` to ``parent`` and sum ``sum_cols``, grouping by all other columns except the join keys.

    Pre-aggregating before each join in a chain, rather than once at the end, reduces the input to every join
    and leaves one row per key and group, so hot keys can't cause skew.
    """
    joined = totals.join(parent.withColumnRenamed(parent_key, key), key).drop(key)
    group_cols = joined.drop(*sum_cols).columns
    return joined.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
