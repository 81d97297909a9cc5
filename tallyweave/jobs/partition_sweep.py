"""Benchmark a join at several partition counts, to tune the count and verify that it doesn't affect the result."""

import time
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, when, zeroifnull

from tallyweave.functions.columns import column
from tallyweave.operators.joins import Keys, inner_join_partitioned, normalize_key_names
from tallyweave.plans.sizes import executor_heap_bytes, file_bytes, require_positive
from tallyweave.session import temporary_setting
from tallyweave.sources.publish import new_output_folder

PARTITION_COUNTS = (1, 2, 4, 8, 12)
RESULT_COLUMNS = ("joined_rows", "joined_keys", "payload_bytes")

# A hash table can take three times the size of its rows while it grows, and tasks get just over half of the heap.
_HASH_JOIN_HEAP_FRACTION = 1 / 6
_ROW_OVERHEAD, _VALUE_OVERHEAD = 16, 8
# Spark repartitions a single partition that exceeds the size in this setting.
_MAX_SINGLE_PARTITION_BYTES_SETTING = "spark.sql.maxSinglePartitionBytes"


def sweep_partitions(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    report_path: str,
    partition_counts: Sequence[int] = PARTITION_COUNTS,
) -> DataFrame:
    """Run the full join once per partition count, publish a CSV report to a new directory, and return it.

    Each row contains a run's input size, ``elapsed_seconds`` and output metrics: ``joined_rows``,
    ``joined_keys`` and ``payload_bytes``, the UTF-8 length of all non-key values. Measuring the payloads
    keeps them from being pruned before the shuffle. The job fails if output metrics differ between runs.

    All runs use the same ``join_method``: "hash" if the smaller side fits comfortably in one executor's memory, with
    the larger side streamed. Otherwise it is "merge", which sorts both sides and spills to disk as needed.
    """
    if not partition_counts:
        raise ValueError("the sweep needs at least one partition count")
    for count in partition_counts:
        require_positive("a partition count", count)
    spark = left.sparkSession
    with new_output_folder(spark, report_path) as staging_dir:
        (left_rows, left_bytes), (right_rows, right_bytes) = _estimate_input_size(
            left
        ), _estimate_input_size(right)
        smaller_bytes, smaller_side = min((left_bytes, "left"), (right_bytes, "right"))
        build_side = (
            smaller_side
            if smaller_bytes <= _HASH_JOIN_HEAP_FRACTION * executor_heap_bytes(spark)
            else None
        )
        input_stats = {
            "left_rows": left_rows,
            "right_rows": right_rows,
            "input_file_bytes": file_bytes(left) + file_bytes(right),
        }
        runs = [
            {
                "num_partitions": count,
                **input_stats,
                **_run_timed_join(left, right, on, count, build_side),
            }
            for count in partition_counts
        ]
        if len({tuple(run[name] for name in RESULT_COLUMNS) for run in runs}) > 1:
            raise RuntimeError(f"the join's result changed between runs: {runs}")
        report = spark.createDataFrame(pa.Table.from_pylist(runs))
        report.coalesce(1).write.csv(staging_dir, header=True)
    return spark.read.csv(str(report_path), report.schema, header=True)


def _estimate_input_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated in-memory size in bytes, which can't be inferred from file size."""
    row_count, text_bytes = df.agg(
        F.count("*"), zeroifnull(F.sum(_text_bytes(df.columns)))
    ).first()
    return row_count, text_bytes + row_count * (
        _ROW_OVERHEAD + _VALUE_OVERHEAD * len(df.columns)
    )


def _text_bytes(names: Sequence[str]) -> Column:
    return sum(
        (zeroifnull(octet_length(column(name).cast("string"))) for name in names),
        lit(0).cast("bigint"),
    )


def _run_timed_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    num_partitions: int,
    build_side: str | None,
) -> dict:
    start_time = time.perf_counter()
    keys = normalize_key_names(on)
    joined = inner_join_partitioned(
        left, right, keys, num_partitions, in_memory=build_side
    )
    # Grouping directly by the join keys would run the final aggregation in the join tasks, storing every key twice.
    key_copies = (when(column(key).isNotNull(), column(key)) for key in keys)
    per_key = joined.groupBy(*key_copies).agg(
        F.count("*").alias("_pairs"),
        F.sum(_text_bytes(joined.drop(*keys).columns)).alias("_bytes"),
    )
    with temporary_setting(
        left.sparkSession, _MAX_SINGLE_PARTITION_BYTES_SETTING, str(2**63 - 1)
    ):
        totals = per_key.agg(
            zeroifnull(F.sum("_pairs")), F.count("*"), zeroifnull(F.sum("_bytes"))
        ).first()
    run_stats = {
        "elapsed_seconds": time.perf_counter() - start_time,
        "join_method": "hash" if build_side else "merge",
    }
    return {**dict(zip(RESULT_COLUMNS, totals)), **run_stats}
