"""Queries that train machine learning models on ``text_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.learning import naive_bayes
from tallyweave.learning.clusters import cluster_articles
from tallyweave.learning.neighbours import with_similar_words
from tallyweave.learning.themes import discover_themes
from tallyweave.learning.word_vectors import learn_vectors
from tallyweave.operators.counting import article_word_counts
from tallyweave.plans.scratch import materialize, new_scratch_path
from tallyweave.queries.shared_sql import ARTICLE_COUNTS_SQL
from tallyweave.sources.tables import read_table


def topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a naive Bayes model on the labelled articles, then predict a topic for every article."""
    counts = materialize(article_word_counts(read_table(spark, data_dir, "text_lines")))
    model_path = new_scratch_path(spark, "topic-classifier")
    naive_bayes.train(counts, read_table(spark, data_dir, "articles"), model_path)
    return naive_bayes.classify(counts, model_path)


TOPIC_CLASSIFIER_SQL = f"""
WITH counts AS {ARTICLE_COUNTS_SQL}, training AS (
    FROM counts JOIN articles USING (article_id) WHERE topic IS NOT NULL
), topics AS (
    SELECT topic, count(DISTINCT article_id) / sum(count(DISTINCT article_id)) OVER () AS prior,
        sum(cnt) + (SELECT count(DISTINCT word) FROM training) AS size
    FROM training GROUP BY topic
), seen AS (
    SELECT topic, word, sum(cnt) AS in_topic FROM training GROUP BY ALL
), scored AS (
    SELECT article_id, topic AS predicted,
        ln(prior) + sum(if(word IN (SELECT word FROM seen), cnt * ln((coalesce(in_topic, 0) + 1) / size), 0))
            AS log_score
    FROM (SELECT *, unnest((SELECT list(topics) FROM topics), recursive := true) FROM counts)
    LEFT JOIN seen USING (topic, word)
    GROUP BY article_id, topic, prior
)
FROM scored QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY round(log_score, 9) DESC, predicted) = 1
"""


def article_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article to one of eight clusters based on word counts. Labels are used only for evaluation."""
    counts = article_word_counts(read_table(spark, data_dir, "text_lines"))
    path = new_scratch_path(spark, "clusters")
    cluster_articles(counts, read_table(spark, data_dir, "articles"), path)
    return spark.read.parquet(path)


def topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an eight-topic model and return each article's topic distribution with each topic's top words."""
    return discover_themes(
        article_word_counts(read_table(spark, data_dir, "text_lines"))
    ).described_mixes()


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an embedding for each frequent word, learned from its context, and its ten most similar words."""
    return with_similar_words(learn_vectors(read_table(spark, data_dir, "text_lines")))
