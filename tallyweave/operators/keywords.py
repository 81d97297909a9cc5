"""Keyword extraction using TF-IDF and frequency ratios."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, log

from tallyweave.functions.columns import integer_divide, widen_to_decimal
from tallyweave.plans.ranking import top_per_group
from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import join_word_totals


def with_document_frequency(article_counts: DataFrame) -> DataFrame:
    """Add ``df``, the number of articles containing the word, and ``articles``, the total article count.

    Both are computed in one pass. The join scans the input again, so it should be materialized.
    """
    grouped = article_counts.groupingSets(
        [["word"], ["article_id"]], "word", "article_id"
    )
    observation = Observation()
    group_counts = grouped.agg(count("*").alias("df")).observe(
        observation, count("article_id").alias("articles")
    )
    doc_frequencies = group_counts.filter(col("word").isNotNull()).select("word", "df")
    joined = join_word_totals(article_counts, doc_frequencies, "word", "df")
    return joined.withColumn(
        "articles", lit(observation.get["articles"]).cast("bigint")
    )


def article_keywords(article_counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` words per article by TF-IDF, breaking ties by the word's byte order.

    The ``score`` is ``cnt * (1 + ln(articles / df))``.
    """
    score = col("cnt") * (1 + log(col("articles") / col("df")))
    scored = with_document_frequency(materialize(article_counts)).withColumn(
        "score", score
    )
    top_k = top_per_group(scored, ["article_id"], [desc("score"), "word"], k)
    return top_k.select("article_id", "pos", "word", "cnt", "score")


def distinctive_words(
    counts: DataFrame, by: str, k: int = 20, min_count: int = 3
) -> DataFrame:
    """Return the top ``k`` words per group by ``cnt / (other_cnt + 1)``, among those with ``cnt >= min_count``.

    ``other_cnt`` is the word's count in all other groups. ``ratio`` divides its relative frequency in the group
    by that in the other groups, with add-one smoothing on both ``other_cnt`` and the other groups' token count.
    """
    counts = materialize(counts)
    word_totals = (
        counts.groupBy("word")
        .agg(F.sum("cnt").alias("total"))
        .filter(col("total") >= min_count)
    )
    candidates = join_word_totals(
        counts.filter(col("cnt") >= min_count), word_totals, "word", "total"
    )
    candidates = candidates.withColumn("other_cnt", col("total") - col("cnt"))
    sort_keys = [
        part.desc() for part in _long_division(col("cnt"), col("other_cnt") + 1)
    ]
    top_k = top_per_group(candidates, [by], [*sort_keys, "word"], k)

    group_totals = counts.groupBy(col(by).alias("_group")).agg(
        F.sum("cnt").alias("inside")
    )
    other_total = counts.agg(F.sum("cnt")).scalar() - col("inside")
    ratio = (col("cnt") / col("inside")) / ((col("other_cnt") + 1) / (other_total + 1))
    joined = top_k.join(group_totals, col(by).eqNullSafe(col("_group")))
    return joined.select(by, "pos", "word", "cnt", "other_cnt", ratio.alias("ratio"))


def _long_division(numerator: Column, denominator: Column) -> list[Column]:
    """Return the quotient's integer part and 36 decimal places as integer sort keys, avoiding floating-point ties."""
    parts, remainder = [], widen_to_decimal(numerator)
    for _ in range(3):
        parts.append(integer_divide(remainder, widen_to_decimal(denominator)))
        remainder = widen_to_decimal(
            remainder % widen_to_decimal(denominator)
        ) * widen_to_decimal(lit(10**18))
    return parts
