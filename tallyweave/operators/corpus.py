"""Corpus statistics and day-over-day trends for timestamped lines of text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_add,
    lit,
    posexplode_outer,
    zeroifnull,
)

from tallyweave.functions.columns import widen_to_decimal
from tallyweave.functions.text import words
from tallyweave.operators.counting import with_written_on, word_count
from tallyweave.plans.scratch import materialize

_ADDITIVE_METRICS = ("line_rows", "blank_rows", "tokens")


def corpus_totals(lines: DataFrame) -> DataFrame:
    """Return exact counts of lines, blank lines, tokens and distinct words at three levels of ``grain``.

    The grains are ``feed_day``, ``feed`` and ``all``. The text is tokenized once: each line is counted on its
    first token, or on a null token if it is blank, and the coarser grains are rolled up from the finest.
    """
    tokens = with_written_on(lines).select(
        "feed", "written_on", posexplode_outer(words("line")).alias("place", "word")
    )
    per_feed_day = tokens.groupBy("feed", "written_on", "word").agg(
        count_if(zeroifnull("place") == 0).alias("line_rows"),
        count_if(col("word").isNull()).alias("blank_rows"),
        count("word").alias("tokens"),
    )
    sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in _ADDITIVE_METRICS]
    per_feed = per_feed_day.groupBy("feed", "word").agg(*sum_exprs)
    overall = per_feed.groupBy("word").agg(*sum_exprs)

    def aggregate_to_grain(word_counts: DataFrame, grain: str, *keys: str) -> DataFrame:
        totals = word_counts.groupBy(*keys).agg(
            *sum_exprs, count("word").alias("distinct_words")
        )
        return totals.select(lit(grain).alias("grain"), "*")

    return (
        aggregate_to_grain(per_feed_day, "feed_day", "feed", "written_on")
        .unionByName(
            aggregate_to_grain(per_feed, "feed", "feed"), allowMissingColumns=True
        )
        .unionByName(aggregate_to_grain(overall, "all"), allowMissingColumns=True)
    )


def dated_word_counts(lines: DataFrame) -> DataFrame:
    """Count words per day as ``written_on``, ``word`` and ``cnt``, skipping lines with a null ``written_at``."""
    return word_count(
        with_written_on(lines.filter(col("written_at").isNotNull())), by=["written_on"]
    )


def vocabulary_growth(daily_counts: DataFrame) -> DataFrame:
    """Return each day's ``tokens``, ``distinct_words``, ``new_words`` and cumulative ``vocabulary`` size."""
    counts = materialize(daily_counts)
    daily_totals = counts.groupBy("written_on").agg(
        F.sum("cnt").alias("tokens"), count("*").alias("distinct_words")
    )
    first_seen = counts.groupBy("word").agg(F.min("written_on").alias("written_on"))
    new_word_counts = first_seen.groupBy("written_on").agg(
        count("*").alias("new_words")
    )
    daily_stats = daily_totals.join(new_word_counts, "written_on", "left").fillna(
        0, ["new_words"]
    )
    # The unpartitioned window is safe because there is only one row per day.
    return daily_stats.withColumn(
        "vocabulary", F.sum("new_words").over(Window.orderBy("written_on"))
    )


def trending_words(
    daily_counts: DataFrame, min_count: int = 5, min_growth: int = 3
) -> DataFrame:
    """Return words whose daily relative frequency is at least ``min_growth`` times the previous day's.

    Add-one smoothing on ``prev_cnt`` keeps ``growth`` finite for new words. A day produces no rows if the
    previous day has no words. The threshold is evaluated with exact decimal arithmetic.
    """
    counts = materialize(daily_counts)
    next_day = date_add("written_on", 1).alias("written_on")
    totals = counts.groupBy("written_on").agg(F.sum("cnt").alias("tokens"))
    # Small enough to broadcast: one row per day.
    totals_with_prev = broadcast(
        totals.join(
            totals.select(next_day, col("tokens").alias("prev_tokens")), "written_on"
        )
    )
    prev_counts = counts.select(next_day, "word", col("cnt").alias("prev_cnt"))
    candidates = (
        counts.filter(col("cnt") >= min_count)
        .join(totals_with_prev, "written_on")
        .join(prev_counts, ["written_on", "word"], "left")
        .fillna(0, ["prev_cnt"])
    )
    numerator = widen_to_decimal("cnt") * widen_to_decimal("prev_tokens")
    denominator = widen_to_decimal(col("prev_cnt") + 1) * widen_to_decimal("tokens")
    growth = numerator.cast("double") / denominator.cast("double")
    trending = candidates.filter(numerator >= denominator * min_growth)
    return trending.select(
        "written_on", "word", "cnt", "prev_cnt", growth.alias("growth")
    )
