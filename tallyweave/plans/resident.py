"""Cache a large, pre-partitioned table for repeated joins in iterative jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from tallyweave.plans.partitioning import choose_partition_count
from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import lookup_join, pairs_per_task


class Resident:
    """Context manager that caches a materialized table, partitioned and sorted once by ``key``.

    Joins inside the ``with`` block shuffle only the other side. Hot keys are salted into several buckets.
    Lost partitions are recomputed from the materialized table.
    """

    def __init__(self, table: DataFrame, key: str):
        num_partitions = choose_partition_count(table)
        num_salts = ceil(count("*") / pairs_per_task(table.sparkSession)).alias(
            "_slices"
        )
        hot_keys = materialize(
            table.groupBy(key).agg(num_salts).filter(col("_slices") > 1)
        )
        self._keys, self._hubs = [key], None
        if not hot_keys.isEmpty():
            self._keys, self._hubs = [key, "_slice"], hot_keys
            salt = zeroifnull(pmod(xxhash64(*table.columns), "_slices")).alias("_slice")
            table = lookup_join(table, hot_keys, [key], "left").select(
                *table.columns, salt
            )
        self._rows = table.repartition(
            num_partitions, *self._keys
        ).sortWithinPartitions(*self._keys)

    def __enter__(self) -> "Resident":
        self._rows.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._rows.unpersist()

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner join with ``lookup``, which must have one row per key."""
        if self._hubs is not None:
            all_salts = explode(
                sequence(lit(0), coalesce("_slices", lit(1)) - 1)
            ).alias("_slice")
            lookup = lookup.join(self._hubs, self._keys[0], "left").select(
                *lookup.columns, all_salts
            )
        return self._rows.join(lookup, self._keys).drop("_slice")
