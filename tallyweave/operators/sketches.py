"""Approximate text statistics from sketches whose size is bounded regardless of vocabulary size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    shiftright,
    size,
    xxhash64,
    zeroifnull,
)

from tallyweave.functions.text import words
from tallyweave.operators.counting import tokenize
from tallyweave.plans.partitioning import merge_group

# A word's error exceeds 1/10,000 of the total token count with probability at most (10,000 / width) ** depth.
COUNT_MIN_DEPTH = 4
COUNT_MIN_WIDTH = 2**16


def distinct_word_sketches(lines: DataFrame, by: str, precision: int = 14) -> DataFrame:
    """Return the exact ``tokens`` count and a HyperLogLog ``sketch`` for each group that contains words.

    A sketch has 2 ** ``precision`` registers. The standard error is 1.04 / sqrt(registers), or 0.8% by default.
    """
    return (
        tokenize(lines.select(by, merge_group(), "line"))
        .groupBy(by, "merge_group")
        .agg(
            count("*").alias("tokens"),
            hll_sketch_agg("word", precision).alias("sketch"),
        )
        .groupBy(by)
        .agg(F.sum("tokens").alias("tokens"), hll_union_agg("sketch").alias("sketch"))
    )


def distinct_word_estimates(sketches: DataFrame, by: str) -> DataFrame:
    """Merge sketches into ``tokens`` and estimated ``distinct_words``, both per group and overall.

    ``grain`` is the name of the ``by`` column for group rows and ``all`` for the overall row. A group may have
    several sketches, such as one from each daily run.
    """
    aggregations = [
        zeroifnull(F.sum("tokens")).alias("tokens"),
        zeroifnull(hll_sketch_estimate(hll_union_agg("sketch"))).alias(
            "distinct_words"
        ),
    ]
    per_group = (
        sketches.groupBy(by).agg(*aggregations).select(lit(by).alias("grain"), "*")
    )
    overall = sketches.agg(*aggregations).withColumn("grain", lit("all"))
    return per_group.unionByName(overall, allowMissingColumns=True)


def frequent_words(lines: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find heavy hitters: words that account for at least 1 / ``one_in`` of all tokens.

    Returns ``word``, ``estimate`` and the exact total ``tokens``. A single pass builds a frequent-items sketch
    of 10 * ``one_in`` counters per task. Estimates never undercount, and overcount by less than a third of the
    threshold, so there are no false negatives and no word below two thirds of the threshold is reported.
    """
    num_counters = lit(10 * one_in)
    partial_sketches = (
        tokenize(lines.select(merge_group(), "line"))
        .groupBy("merge_group")
        .agg(
            call_function("approx_top_k_accumulate", col("word"), num_counters).alias(
                "sketch"
            ),
            count("*").alias("tokens"),
        )
    )
    # Group by a constant so that input without words produces no rows instead of an empty sketch.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
            "sketch"
        ),
        F.sum("tokens").alias("tokens"),
    )
    top_items = inline(
        call_function("approx_top_k_estimate", col("sketch"), num_counters)
    )
    estimates = merged.select(top_items.alias("word", "estimate"), "tokens")
    return estimates.filter(col("estimate") * one_in >= col("tokens"))


def count_min_sketch(lines: DataFrame) -> DataFrame:
    """Build a Count-Min sketch of the words as a table of ``cell`` and ``cnt`` with at most depth * width rows.

    Sketches of different texts can be merged with ``merge_counts(..., key="cell")``.
    """
    cells = tokenize(lines.select("line")).select(
        explode(_count_min_cells("word")).alias("cell")
    )
    return cells.groupBy("cell").agg(count("*").alias("cnt"))


def estimate_word_counts(sketch: DataFrame, query_words: DataFrame) -> DataFrame:
    """Return an upper-bound ``estimate`` and the exact total ``tokens`` for each distinct non-null query ``word``."""
    probes = (
        query_words.select("word")
        .dropna()
        .select("word", explode(_count_min_cells("word")).alias("cell"))
    )
    cell_counts = probes.join(broadcast(sketch), "cell", "left")
    # Each token increments one cell in every sketch row, so the first row sums to the total token count.
    total_tokens = (
        sketch.filter(col("cell") < COUNT_MIN_WIDTH)
        .agg(zeroifnull(F.sum("cnt")))
        .scalar()
    )
    estimates = cell_counts.groupBy("word").agg(
        F.min(zeroifnull("cnt")).alias("estimate")
    )
    return estimates.withColumn("tokens", total_tokens)


def line_length_quantiles(
    lines: DataFrame,
    by: str,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate words per line (``line_words``) by group and percentile ``pct``.

    ``line_rows`` is the exact number of non-null lines in the group.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    lengths = lines.filter(col("line").isNotNull()).select(
        by, size(words("line")).alias("length")
    )
    summary = lengths.groupBy(by).agg(
        count("*").alias("line_rows"),
        percentile_approx("length", fractions, math.ceil(1 / rank_error)).alias(
            "line_words"
        ),
    )
    per_percentile = inline(
        arrays_zip(lit(list(percentiles)).alias("pct"), "line_words")
    )
    return summary.select(by, "line_rows", per_percentile).select(
        by, "pct", "line_rows", "line_words"
    )


def _count_min_cells(word_col: str) -> Column:
    """Return a word's cell index in each sketch row, using disjoint 16-bit slices of one 64-bit hash."""
    word_hash = xxhash64(word_col)
    bits_per_row = COUNT_MIN_WIDTH.bit_length() - 1
    buckets = [
        shiftright(word_hash, row * bits_per_row).bitwiseAND(COUNT_MIN_WIDTH - 1)
        for row in range(COUNT_MIN_DEPTH)
    ]
    return array(
        *(
            (bucket + row * COUNT_MIN_WIDTH).cast("int")
            for row, bucket in enumerate(buckets)
        )
    )
