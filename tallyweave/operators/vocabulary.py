"""Word frequency distribution reports, computed from a count table with ``word`` and ``cnt``.

Several reports use the frequency spectrum, which has one row per distinct count. The spectrum is always small:
d distinct counts require at least 1 + 2 + ... + d tokens, so N tokens produce fewer than sqrt(2N) rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    log,
    regr_intercept,
    regr_slope,
    sequence,
    when,
)

from tallyweave.plans.ranking import top_per_group, with_position
from tallyweave.plans.scratch import materialize
from tallyweave.plans.sizes import shuffle_partitions
from tallyweave.plans.skew import lookup_join

_RANKS_PER_ROW = 10_000


def top_words(counts: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` most frequent words per group, ranked in ``pos``. Ties are broken by byte order."""
    return top_per_group(counts, by, [desc("cnt"), "word"], k).select(
        *by, "pos", "word", "cnt"
    )


def frequency_spectrum(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the number of ``distinct_words`` for each group and ``cnt``.

    ``words_at_least`` is the number of words with that count or higher, and ``tokens_at_least`` is their
    total token count. Together they show what a frequency cutoff at ``cnt`` would retain.
    """
    spectrum = counts.groupBy(*by, "cnt").agg(count("*").alias("distinct_words"))
    cumulative_window = Window.partitionBy(*by).orderBy(desc("cnt"))
    return spectrum.withColumns(
        {
            "words_at_least": F.sum("distinct_words").over(cumulative_window),
            "tokens_at_least": F.sum(col("cnt") * col("distinct_words")).over(
                cumulative_window
            ),
        }
    )


def ranked_vocabulary(counts: DataFrame) -> DataFrame:
    """Rank words by descending count in ``pos`` and add their cumulative token ``coverage``.

    The running total needs no window over the vocabulary: it is the token count of all words at least as
    frequent, minus that of the tied words ranked later.
    """
    ranked = with_position(counts.orderBy(desc("cnt"), "word"))
    spectrum = materialize(frequency_spectrum(ranked))
    cumulative_tokens = col("tokens_at_least") - col("cnt") * (
        col("words_at_least") - col("pos")
    )
    coverage = cumulative_tokens / spectrum.agg(F.max("tokens_at_least")).scalar()
    return lookup_join(ranked, spectrum, ["cnt"]).select(
        "word", "cnt", "pos", coverage.alias("coverage")
    )


def zipf_fit(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit ln(count) = ``intercept`` + ``slope`` * ln(rank) by least squares for each group of two or more words.

    Words with the same count have consecutive ranks, so the spectrum provides rank ranges without sorting the
    vocabulary. The ranges are chunked and repartitioned before being exploded into data points.
    """
    last_rank = col("words_at_least")
    first_rank = last_rank - col("distinct_words") + 1
    chunks = frequency_spectrum(counts, by).select(
        *by,
        "cnt",
        last_rank,
        explode(sequence(first_rank, last_rank, lit(_RANKS_PER_ROW))).alias("start"),
    )
    ranks = sequence("start", least(col("start") + (_RANKS_PER_ROW - 1), last_rank))
    partitioned = chunks.repartition(
        shuffle_partitions(counts.sparkSession), *by, "start"
    )
    points = partitioned.select(*by, "cnt", explode(ranks).alias("rank"))
    x, y = log("rank"), log("cnt")
    is_constant = F.min("cnt") == F.max("cnt")
    fits = points.groupBy(*by).agg(
        count("*").alias("distinct_words"),
        when(is_constant, 0.0).otherwise(regr_slope(y, x)).alias("slope"),
        when(is_constant, F.max(y)).otherwise(regr_intercept(y, x)).alias("intercept"),
    )
    return fits.filter(col("distinct_words") >= 2)
