"""Helpers for controlling partition counts and task parallelism."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id, when

from tallyweave.functions.columns import column
from tallyweave.plans.sizes import estimated_bytes, require_positive, shuffle_partitions

_MERGE_GROUPS = 256
_FEWEST_BYTES_PER_TASK = 2**18
_MOST_BYTES_PER_TASK = 2**23


def hash_repartition(
    df: DataFrame, num_partitions: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition like ``df.repartition(num_partitions, *keys)``, but prevent Spark from changing the count.

    Spark eliminates a repartition whose input already has matching partitioning, then coalesces that input's
    small partitions. It also replaces a repartition directly below a join with a shuffle that uses the default
    partition count. Shuffling on derived copies of the keys and then renaming them prevents both optimizations.
    """
    require_positive("num_partitions", num_partitions)
    aliases = {key: f"_routing{i}" for i, key in enumerate(keys)}
    rekeyed = df.withColumns(
        {key: when(column(key).isNotNull(), column(key)) for key in keys}
    )
    shuffled = rekeyed.withColumnsRenamed(aliases).repartition(
        num_partitions, *aliases.values()
    )
    return shuffled.withColumnsRenamed({alias: key for key, alias in aliases.items()})


def choose_partition_count(table: DataFrame) -> int:
    """Choose a partition count for repeated work on a materialized table whose partitions Spark can't coalesce.

    Small tables get up to one partition per core, and large tables up to the session's shuffle partition count.
    """
    spark = table.sparkSession
    size_bytes = estimated_bytes(table)
    parallelism = min(
        spark.sparkContext.defaultParallelism, size_bytes // _FEWEST_BYTES_PER_TASK
    )
    return min(
        shuffle_partitions(spark),
        max(2, parallelism, size_bytes // _MOST_BYTES_PER_TASK),
    )


def merge_group() -> Column:
    """Return a ``merge_group`` column for merging per-task sketches in two stages, so no task merges them all."""
    return pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group")
