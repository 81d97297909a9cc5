"""Table size estimates and cluster settings available at planning time."""

from pyspark.sql import DataFrame, SparkSession


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def file_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``, using Spark's existing file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        source.relation().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )


def has_files(scan: DataFrame) -> bool:
    """Return whether any file matches the scan's ``_metadata`` filters, using only Spark's file listing."""
    return scan._jdf.queryExecution().toRdd().getNumPartitions() > 0


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``, so that Spark will broadcast it."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def executor_heap_bytes(spark: SparkSession) -> int:
    """Return the heap size of each executor, or of the driver in local mode."""
    sc = spark.sparkContext
    if sc._jsc.isLocal():
        return sc._jvm.Runtime.getRuntime().maxMemory()
    return sc._jsc.sc().executorMemory() * 2**20


def require_positive(name: str, value: int) -> None:
    """Raise ``ValueError`` unless a partition, shard or row count is a positive integer."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a whole number of at least 1, not {value!r}")
