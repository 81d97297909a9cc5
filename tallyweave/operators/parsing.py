"""Parse ``key TAB value`` lines into typed columns, with a failure reason for malformed lines."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, spark_partition_id, when

from tallyweave.functions.records import (
    count_fault,
    extract_key,
    record_fault,
    extract_value,
)

LineValidator = Callable[[Column, Column, Column], Column]


def parse_records(
    lines: DataFrame, payload_col: str, line_col: str = "line"
) -> DataFrame:
    """Parse each line into a numeric key ``k`` (so 007 equals 7), a payload and a ``reason`` if invalid."""
    return _parse_key_value_lines(
        lines, line_col, "k", payload_col, record_fault, number="k"
    )


def parse_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse each line into ``word``, ``cnt`` and a ``reason`` if invalid."""
    return _parse_key_value_lines(
        lines, line_col, "word", "cnt", count_fault, number="cnt"
    )


def filter_valid(parsed: DataFrame) -> DataFrame:
    """Return the lines that parsed successfully."""
    return parsed.filter(col("reason").isNull()).drop("reason")


def filter_invalid(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse."""
    return parsed.filter(col("reason").isNotNull())


def _parse_key_value_lines(
    lines: DataFrame,
    line_col: str,
    key: str,
    value: str,
    validator: LineValidator,
    number: str,
) -> DataFrame:
    line, reason = col(line_col), col("reason")
    return (
        lines.withColumns({key: extract_key(line), value: extract_value(line)})
        .withColumn("reason", validator(line, col(key), col(value)))
        .withColumn(number, when(reason.isNull(), col(number).cast("bigint")))
        # Block predicate pushdown, which would inline these expressions into each downstream filter and validate
        # every line several times. Spark doesn't push filters past a projection that uses spark_partition_id().
        .withColumn("reason", when(spark_partition_id() >= 0, reason))
    )
