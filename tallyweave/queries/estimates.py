"""Approximate queries that use compact sketches when an exact result isn't worth the shuffle cost."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.operators import sketches
from tallyweave.operators.join_estimate import estimate_join_size
from tallyweave.plans.scratch import new_scratch_path
from tallyweave.sources.publish import publish_table
from tallyweave.sources.tables import read_table


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary size per feed and overall from one stored HyperLogLog sketch per feed."""
    feed_sketches = sketches.distinct_word_sketches(
        read_table(spark, data_dir, "text_lines"), "feed"
    )
    stored_sketches = publish_table(
        feed_sketches, new_scratch_path(spark, "vocabulary-sketches")
    )
    return sketches.distinct_word_estimates(stored_sketches, "feed")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (words that account for at least 0.1% of tokens) without keeping a count for every word."""
    return sketches.frequent_words(
        read_table(spark, data_dir, "text_lines"), one_in=1000
    )


def approx_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the count of each lexicon word from a stored Count-Min sketch of the text."""
    sketch = sketches.count_min_sketch(read_table(spark, data_dir, "text_lines"))
    stored_sketch = publish_table(sketch, new_scratch_path(spark, "count-min"))
    return sketches.estimate_word_counts(
        stored_sketch, read_table(spark, data_dir, "lexicon")
    )


def approx_line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the 90th and 99th percentiles of words per line in each feed."""
    return sketches.line_length_quantiles(
        read_table(spark, data_dir, "text_lines"), "feed"
    )


def approx_join_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the output row count and matching key count of the record join without running it."""
    left = read_table(spark, data_dir, "left_records")
    right = read_table(spark, data_dir, "right_records")
    return estimate_join_size(left, right, "k")
