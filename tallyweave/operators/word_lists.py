"""Word counts combined with stop word lists, lexicons and the article catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, zeroifnull

from tallyweave.functions.normalize import normalize_token
from tallyweave.operators.counting import tokenize, word_count
from tallyweave.plans.sizes import fits_broadcast
from tallyweave.plans.skew import lookup_join


def normalized_counts(counts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Merge the counts of spellings that differ only in case, Unicode form or surrounding punctuation.

    Returns ``word``, ``cnt`` and the number of ``spellings``. Drops punctuation-only tokens and any word that
    matches a normalized ``word`` in ``stop_words``. Stop words are unioned into the same aggregation as rows
    with a null count, so the list can be any size.
    """
    stop_tokens = stop_words.select("word").dropna()
    tokens = counts.select("word", "cnt").unionByName(
        stop_tokens, allowMissingColumns=True
    )
    normalized = tokens.select(normalize_token("word").alias("word"), "cnt")
    merged = normalized.groupBy("word").agg(
        F.sum("cnt").alias("cnt"),
        count("*").alias("spellings"),
        bool_or(col("cnt").isNull() | (col("word") == "")).alias("dropped"),
    )
    return merged.filter(~col("dropped")).drop("dropped")


def word_count_by_topic(lines: DataFrame, articles: DataFrame) -> DataFrame:
    """Return ``cnt`` and ``article_count`` per ``topic`` and ``word`` for the articles in the catalog."""
    text = lines.select("article_id", "line")
    labelled = lookup_join(text, articles.select("article_id", "topic"), ["article_id"])
    per_article = word_count(labelled, by=["topic", "article_id"])
    return per_article.groupBy("topic", "word").agg(
        F.sum("cnt").alias("cnt"), count("*").alias("article_count")
    )


def category_totals(lines: DataFrame, lexicon: DataFrame, by: str) -> DataFrame:
    """Return ``hits``, ``distinct_words`` and a weighted ``score`` per group and lexicon ``category``.

    Each token counts as one hit per distinct lexicon row that matches it exactly. Null weights count as 0.
    """
    entries = lexicon.select("word", "category", "weight").distinct()
    per_category = entries.groupBy("word", "category").agg(
        count("*").alias("entries"), zeroifnull(F.sum("weight")).alias("weight")
    )
    tokens = tokenize(lines.select(by, "line"))
    if fits_broadcast(lexicon):
        # Drop words missing from the lexicon before the shuffle. Otherwise, the join below drops their counts.
        tokens = tokens.join(broadcast(lexicon.select("word")), "word", "left_semi")
    counts = tokens.groupBy(by, "word").agg(count("*").alias("cnt"))
    return (
        counts.join(per_category, "word")
        .groupBy(by, "category")
        .agg(
            F.sum(col("cnt") * col("entries")).alias("hits"),
            count("*").alias("distinct_words"),
            F.sum(col("cnt") * col("weight")).alias("score"),
        )
    )
