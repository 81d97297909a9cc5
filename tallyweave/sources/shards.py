"""Parquet tables stored as sorted shards with disjoint keys."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tallyweave.functions.columns import column, quoted
from tallyweave.plans.sizes import require_positive
from tallyweave.sources.filesystem import Location
from tallyweave.sources.publish import new_output_folder, part_number

_LAYOUT_FILE = "_layout.json"


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write each partition of ``sharded_df`` to at most one file in a new directory, preserving row order."""
    with new_output_folder(sharded_df.sparkSession, path) as staging_dir:
        sharded_df.write.option("maxRecordsPerFile", 0).parquet(staging_dir)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_shards``, adding each row's ``shard`` and its 1-based ``pos`` in that shard."""
    position = col("_metadata.row_index") + 1
    return spark.read.parquet(str(path)).select(
        "*", part_number().alias("shard"), position.alias("pos")
    )


def write_buckets(
    df: DataFrame, path: str, key: str | Sequence[str], num_buckets: int
) -> None:
    """Write ``df`` to a new directory as a table bucketed and sorted by ``key`` (one or more columns).

    Two tables with the same key type and bucket count can be joined and grouped on the key without a
    shuffle. Each bucket is one file, unless a hot key makes it large enough to be split across several tasks.
    """
    require_positive("num_buckets", num_buckets)
    spark = df.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    bucket_id = pmod(F.hash(*map(column, keys)), lit(num_buckets))
    rebalanced_df = (
        df.withColumn("_bucket", bucket_id).hint("rebalance", "_bucket").drop("_bucket")
    )
    with new_output_folder(spark, path) as staging_dir, _temp_table_name(
        spark
    ) as table_name:
        writer = (
            rebalanced_df.write.format("parquet")
            .bucketBy(num_buckets, keys)
            .sortBy(keys)
        )
        writer.option("path", staging_dir).saveAsTable(table_name)
        layout = {
            "columns": df.schema.toNullable().toDDL(),
            "keys": keys,
            "buckets": num_buckets,
        }
        (Location(spark, staging_dir) / _LAYOUT_FILE).write_text(json.dumps(layout))


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_buckets`` in any session, making its bucketing metadata available to Spark."""
    table_dir = Location(spark, path)
    layout = json.loads((table_dir / _LAYOUT_FILE).read_bytes())
    key = ", ".join(map(quoted, layout["keys"]))
    escaped_path = str(table_dir).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({layout['columns']}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {int(layout['buckets'])} BUCKETS "
            f"LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, since Spark supports bucketing only through its catalog.

    The table is dropped on exit, which removes the catalog entry but keeps the data files.
    """
    table_name = f"tallyweave_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
