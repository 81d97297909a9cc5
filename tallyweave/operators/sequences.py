"""N-gram, co-occurrence and collocation counts. Word sequences never cross line boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    greatest,
    inline,
    least,
    lit,
    stack,
    substring_index,
    when,
)

from tallyweave.functions.text import word_windows, words
from tallyweave.plans.packing import count_row_occurrences
from tallyweave.plans.scratch import materialize
from tallyweave.plans.sizes import file_bytes, require_positive, shuffle_partitions
from tallyweave.plans.skew import (
    find_hot_values,
    join_word_totals,
    sample_fraction,
    with_salt,
)

_TEXT_BYTES_PER_GROUP = 2**24
# Most n-grams are distinct, so the aggregation state is dozens of times larger than the compressed text.
_TEXT_BYTES_PER_NGRAM_TASK = 2**21


def with_next_words(
    lines: DataFrame, num_next_words: int, text_col: str = "line"
) -> DataFrame:
    """Return one row per token ``w0``, with the next words in ``w1``, ``w2``, ... (null past the end of the line)."""
    tokenized = lines.select(words(text_col).alias("words"))
    return tokenized.select(inline(word_windows(col("words"), num_next_words + 1)))


def ngram_counts(
    lines: DataFrame, sizes: Sequence[int] = (2, 3), min_count: int = 2
) -> DataFrame:
    """Return ``n``, ``ngram`` and ``cnt`` for each n-gram that occurs at least ``min_count`` times.

    Map-side aggregation would buffer nearly every n-gram in a file split. Instead, the longest n-gram at each
    position is partitioned by prefix, then truncated to each size and counted after the shuffle. The partition
    count scales with the input size. An extra scan samples for hot prefixes, which are salted across tasks.
    """
    for size in sizes:
        require_positive("an n-gram size", size)
    spark = lines.sparkSession
    prefix_hash = F.hash(_ngram_prefix(min(sizes)))
    hot_keys = find_hot_values(
        _extract_longest_ngrams(lines.sample(sample_fraction(spark), seed=0), sizes),
        prefix_hash,
    )
    salted = with_salt(_extract_longest_ngrams(lines, sizes), prefix_hash, hot_keys)

    num_partitions = max(
        shuffle_partitions(spark), file_bytes(lines) // _TEXT_BYTES_PER_NGRAM_TASK
    )
    partition_key = F.hash(prefix_hash, "salt")
    partitioned = salted.repartition(num_partitions, partition_key).withColumn(
        "share", partition_key
    )
    stack_args = []
    for size in sorted(set(sizes)):
        is_long_enough = _ngram_prefix(size - 1) != col("run")
        stack_args += [lit(size), when(is_long_enough, _ngram_prefix(size))]
    ngrams = partitioned.select(
        "share",
        "salt",
        stack(lit(len(stack_args) // 2), *stack_args).alias("n", "ngram"),
    )
    # Including the partition key in the grouping lets Spark aggregate without another shuffle.
    counts = (
        ngrams.dropna(subset="ngram")
        .groupBy("share", "salt", "n", "ngram")
        .agg(F.count("*").alias("cnt"))
    )

    is_frequent = col("cnt") >= min_count
    if hot_keys.num_rows:
        is_partial = col("salt").isNotNull()
        counts = (
            counts.filter(is_frequent | is_partial)
            .groupBy("n", "ngram")
            .agg(F.sum("cnt").alias("cnt"))
        )
    return counts.filter(is_frequent).select("n", "ngram", "cnt")


def cooccurrence_pairs(lines: DataFrame, distance: int) -> DataFrame:
    """Return each pair of tokens at most ``distance`` apart as ``word_a`` and ``word_b``, in byte order."""
    require_positive("distance", distance)
    context_word = explode(
        array(*(f"w{offset}" for offset in range(1, distance + 1)))
    ).alias("later")
    pairs = (
        with_next_words(lines, distance)
        .select("w0", context_word)
        .filter(col("later").isNotNull())
    )
    return pairs.select(
        least("w0", "later").alias("word_a"), greatest("w0", "later").alias("word_b")
    )


def cooccurrence_counts(
    lines: DataFrame, distance: int = 3, min_count: int = 2
) -> DataFrame:
    """Return the upper triangle of the co-occurrence matrix: ``word_a``, ``word_b`` and ``cnt`` >= ``min_count``."""
    num_buckets = max(
        shuffle_partitions(lines.sparkSession),
        file_bytes(lines) // _TEXT_BYTES_PER_GROUP,
    )
    counts = count_row_occurrences(cooccurrence_pairs(lines, distance), num_buckets)
    return counts.filter(col("cnt") >= min_count)


def collocations(lines: DataFrame, min_count: int = 5) -> DataFrame:
    """Return bigrams that occur at least ``min_count`` times, with their ``lift`` (observed / expected count).

    Expected counts use each word's marginal totals in first and second position over all bigrams, including rare ones.
    """
    bigrams = with_next_words(lines, 1).toDF("first_word", "second_word").dropna()
    bigram_counts = materialize(
        bigrams.groupBy("first_word", "second_word").agg(F.count("*").alias("cnt"))
    )
    scored = bigram_counts.filter(col("cnt") >= min_count)
    for word_col, total_col in (
        ("first_word", "first_total"),
        ("second_word", "second_total"),
    ):
        totals = bigram_counts.groupBy(word_col).agg(F.sum("cnt").alias(total_col))
        scored = join_word_totals(
            scored, totals.filter(col(total_col) >= min_count), word_col, total_col
        )
    numerator = col("cnt").cast("double") * bigram_counts.agg(F.sum("cnt")).scalar()
    lift = numerator / (col("first_total").cast("double") * col("second_total"))
    return scored.select("first_word", "second_word", "cnt", lift.alias("lift"))


def _extract_longest_ngrams(lines: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Return the longest n-gram at each start position as ``run``: up to ``max(sizes)`` space-separated words."""
    windows = with_next_words(lines, max(sizes) - 1).dropna(subset=f"w{min(sizes) - 1}")
    return windows.select(concat_ws(" ", *windows.columns).alias("run"))


def _ngram_prefix(count: int) -> Column:
    return substring_index("run", " ", count)
