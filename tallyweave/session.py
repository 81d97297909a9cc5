"""Spark session setup with recommended settings for this package's jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    app_name: str = "tallyweave", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master and resources come from ``spark-submit`` or ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for name, value in missing_settings(spark).items():
        spark.conf.set(name, value)
    return spark


def missing_settings(spark: SparkSession) -> dict[str, str]:
    """Return the recommended settings that neither the cluster nor the caller has configured."""
    listing_parallelism = max(16, spark.sparkContext.defaultParallelism)
    recommended = {
        # Streams keep state for every word and line id, which can outgrow the heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # A file stream otherwise starts one task per new file, only to look up its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        # Splitting skewed join partitions is worth an extra downstream shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    return {
        name: value
        for name, value in recommended.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for actions run inside the context, and restore it on exit."""
    original = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original)
