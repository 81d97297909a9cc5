"""Sort a table by key, either globally or within hash partitions."""

from pyspark.sql import DataFrame

from tallyweave.functions.columns import column
from tallyweave.plans.partitioning import hash_repartition
from tallyweave.plans.ranking import sort_globally


def sort_by_key(df: DataFrame, key: str = "word") -> DataFrame:
    """Sort globally by key, ascending with nulls first. Strings are compared by their UTF-8 bytes.

    The rows of a hot key are spread across adjacent partitions.
    """
    return sort_globally(df, [column(key)])


def partition_by_key(
    df: DataFrame, num_partitions: int, key: str = "word"
) -> DataFrame:
    """Hash partition by key into ``num_partitions`` partitions, each sorted ascending with nulls first.

    A key's partition depends only on the key and the partition count, so hot keys cause skew. Use
    ``sort_by_key`` when balanced partitions matter more than co-locating each key's rows.
    """
    return hash_repartition(df, num_partitions, [key]).sortWithinPartitions(column(key))
