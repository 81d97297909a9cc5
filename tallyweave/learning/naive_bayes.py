"""Multinomial naive Bayes with add-one smoothing, implemented as joins and aggregations over word counts.

The model is stored as two Parquet tables, so neither the vocabulary nor the set of topics has to fit in one process.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    lit,
    log,
    log1p,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import balanced_join, lookup_join
from tallyweave.sources.publish import new_output_folder

_WORDS, _TOPICS = "words", "topics"


def train(article_counts: DataFrame, articles: DataFrame, model_path: str) -> None:
    """Train on the articles that have words and a ``topic``, and write the model to a new directory."""
    spark = article_counts.sparkSession
    labels = articles.select("article_id", "topic").dropna()
    with new_output_folder(spark, model_path) as staging_path:
        labelled = lookup_join(article_counts, labels, ["article_id"])
        counts = labelled.groupBy("word", "topic").agg(F.sum("cnt").alias("topic_cnt"))
        # Flag one row per word, so that counting flagged rows gives the distinct word count.
        is_first = row_number().over(Window.partitionBy("word").orderBy("topic")) == 1
        counts.withColumns(
            {"weight": log1p("topic_cnt"), "is_first": is_first}
        ).write.parquet(f"{staging_path}/{_WORDS}")

        counts = spark.read.parquet(f"{staging_path}/{_WORDS}")
        vocab_size = counts.agg(count_if("is_first")).scalar()
        token_counts = counts.groupBy("topic").agg(F.sum("topic_cnt").alias("tokens"))
        train_labels = labels.join(
            article_counts.select("article_id").distinct(), "article_id"
        )
        topics = (
            train_labels.groupBy("topic")
            .agg(count("*").alias("articles"))
            .join(token_counts, "topic")
        )
        topics.select(
            "topic",
            log(col("articles") / train_labels.agg(count("*")).scalar()).alias(
                "log_prior"
            ),
            log(col("tokens") + vocab_size).alias("log_size"),
        ).write.parquet(f"{staging_path}/{_TOPICS}")


def classify(article_counts: DataFrame, model_path: str) -> DataFrame:
    """Return each article's ``predicted`` topic and its ``log_score``. Ties go to the first topic in byte order.

    The score is ``log_prior - known words * log_size`` plus the evidence from words seen with the topic in
    training, so only those words need to be joined. Out-of-vocabulary words are ignored.
    """
    reader = article_counts.sparkSession.read
    word_counts = reader.parquet(f"{model_path}/{_WORDS}")
    topics = reader.parquet(f"{model_path}/{_TOPICS}")
    evidence = materialize(
        balanced_join(article_counts, word_counts, ["word"])
        .groupBy("article_id", "topic")
        .agg(
            F.sum(col("cnt") * col("weight")).alias("evidence"),
            F.sum(when(col("is_first"), col("cnt"))).alias("known"),
        )
    )
    all_articles = article_counts.select("article_id").unionByName(
        evidence, allowMissingColumns=True
    )
    known_counts = materialize(
        all_articles.groupBy("article_id").agg(
            zeroifnull(F.sum("known")).alias("known")
        )
    )
    fallback_candidates = known_counts.withColumn(
        "topics", _get_fallback_topics(topics)
    ).select(
        "article_id",
        "known",
        explode("topics").alias("topic"),
        lit(0.0).alias("evidence"),
    )
    candidates = (
        evidence.drop("known")
        .join(known_counts, "article_id")
        .unionByName(fallback_candidates)
    )

    score = col("log_prior") - col("known") * col("log_size") + col("evidence")
    # Round so that floating-point summation order cannot break an exact tie.
    sort_key = struct(
        -F.round(score, 9), col("topic").alias("predicted"), score.alias("log_score")
    )
    best = (
        lookup_join(candidates, topics, ["topic"])
        .groupBy("article_id")
        .agg(F.min(sort_key).alias("best"))
    )
    return best.select("article_id", "best.predicted", "best.log_score")


def _get_fallback_topics(topics: DataFrame) -> Column:
    """Return the topics that could score highest without any matching words.

    Among topics with equal priors, this is the one with the fewest tokens, or the first by name if every word is
    out of vocabulary. Priors come from integer counts, so N training articles give under sqrt(2N) distinct priors.
    """
    candidates = array(
        F.min(struct("log_size", "topic"))["topic"], F.min("topic")
    ).alias("contenders")
    candidates_by_prior = topics.groupBy("log_prior").agg(candidates)
    return candidates_by_prior.agg(
        array_distinct(flatten(collect_list("contenders")))
    ).scalar()
