"""Inner join two ``key TAB payload`` text inputs into ``key TAB left TAB right`` text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    rand,
    substring_index,
)

from tallyweave.functions.records import TAB, extract_key, extract_value
from tallyweave.operators.joins import inner_join_partitioned
from tallyweave.operators.parsing import filter_valid, parse_records, filter_invalid
from tallyweave.plans.scratch import materialize, scratch_scope
from tallyweave.plans.skew import balanced_join, sample_fraction
from tallyweave.sources.publish import QUARANTINE, new_output_folder
from tallyweave.sources.text import read_lines


def inner_join_files(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    output_path: str,
    num_partitions: int | None = None,
    line_sep: str = "\n",
) -> None:
    """Inner join two text inputs on their integer keys and write one line per matching pair to a new directory.

    Payloads are preserved byte for byte. Invalid lines are excluded from the join and written, with their side, file
    and reason, to the output's ``_quarantine`` Parquet table. Only ``line_sep`` terminates an input line, so a
    stray CR makes a line invalid rather than truncating its payload. If ``num_partitions`` is set, the join
    uses that many partitions and each key is written to a single file; otherwise, hot keys are spread across tasks.
    """
    left_lines = _read_parsed(spark, left_path, "lv", line_sep)
    right_lines = _read_parsed(spark, right_path, "rv", line_sep)
    left = filter_valid(left_lines).select("k", "lv")
    right = filter_valid(right_lines).select("k", "rv")
    lines = _tag_join_side(left_lines, "left").union(
        _tag_join_side(right_lines, "right")
    )
    with new_output_folder(spark, output_path) as staging_dir, scratch_scope():
        if num_partitions is None:
            # A single scan yields both the invalid lines and a sample for hot-key detection.
            is_sampled = rand(0) < sample_fraction(spark)
            lines = materialize(lines.filter(col("reason").isNotNull() | is_sampled))
            samples = lines.filter(col("side") == "left"), lines.filter(
                col("side") == "right"
            )
            joined = balanced_join(left, right, ["k"], samples)
        else:
            joined = inner_join_partitioned(left, right, "k", num_partitions)
        joined.select(concat_ws(TAB, col("k").cast("string"), "lv", "rv")).write.text(
            staging_dir
        )
        filter_invalid(lines).drop("k").write.parquet(f"{staging_dir}/{QUARANTINE}")


def read_records(
    spark: SparkSession, path: str, payload_col: str, line_sep: str = "\n"
) -> DataFrame:
    """Read the valid lines of a join input into the join key ``k`` and a column named by ``payload_col``."""
    return filter_valid(_read_parsed(spark, path, payload_col, line_sep)).select(
        "k", payload_col
    )


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``inner_join_files`` into columns ``k``, ``lv`` and ``rv``."""
    line = col("value")
    return spark.read.text(str(path)).select(
        extract_key(line).cast("bigint").alias("k"),
        extract_value(substring_index(line, TAB, 2)).alias("lv"),
        extract_value(line).alias("rv"),
    )


def _read_parsed(
    spark: SparkSession, path: str, payload_col: str, line_sep: str
) -> DataFrame:
    return parse_records(read_lines(spark, path, line_sep, repair=False), payload_col)


def _tag_join_side(parsed: DataFrame, side: str) -> DataFrame:
    line = make_valid_utf8("line").alias("line")
    return parsed.select(lit(side).alias("side"), "file_path", line, "reason", "k")
