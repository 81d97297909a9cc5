"""Queries for article indexing, keyword extraction and search."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.jobs.index import build_index
from tallyweave.operators import keywords, search
from tallyweave.operators.counting import article_word_counts
from tallyweave.plans.scratch import new_scratch_path
from tallyweave.queries.shared_sql import ARTICLE_COUNTS_SQL, words_sql
from tallyweave.sources.tables import read_table


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an inverted index from words to articles, with posting lists split into blocks of 1,000."""
    return build_index(
        read_table(spark, data_dir, "text_lines"), new_scratch_path(spark, "index")
    )


INVERTED_INDEX_SQL = f"""
SELECT word, block_no, list(article_id ORDER BY article_id) AS article_ids, list(cnt ORDER BY article_id) AS cnts
FROM (
    SELECT *, ((row_number() OVER (PARTITION BY word ORDER BY article_id) - 1) // 1000)::INT AS block_no
    FROM {ARTICLE_COUNTS_SQL}
)
GROUP BY ALL
"""


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's top five keywords by TF-IDF."""
    return keywords.article_keywords(
        article_word_counts(read_table(spark, data_dir, "text_lines"))
    )


ARTICLE_KEYWORDS_SQL = f"""
WITH counts AS {ARTICLE_COUNTS_SQL}, scored AS (
    SELECT *,
        cnt * (1 + ln((SELECT count(DISTINCT article_id) FROM counts) / count(*) OVER (PARTITION BY word))) AS score
    FROM counts
)
SELECT article_id, row_number() OVER (PARTITION BY article_id ORDER BY score DESC, word)::INT AS pos,
    word, cnt, score
FROM scored
QUALIFY pos <= 5
"""


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten articles for each saved search, ranked by BM25."""
    return search.ranked_search(
        read_table(spark, data_dir, "text_lines"),
        read_table(spark, data_dir, "phrases"),
    )


RANKED_SEARCH_SQL = f"""
WITH counts AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS df, sum(cnt) OVER (PARTITION BY article_id) AS size,
        count(DISTINCT article_id) OVER () AS n, sum(cnt) OVER () AS total
    FROM {ARTICLE_COUNTS_SQL}
), scored AS (
    SELECT phrase_id, article_id,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * cnt / (cnt + 1.2 * (0.25 + 0.75 * size / (total / n))))
            AS score
    FROM counts JOIN (SELECT DISTINCT phrase_id, unnest({words_sql("phrase")}) AS word FROM phrases) USING (word)
    GROUP BY ALL
)
SELECT phrase_id, row_number() OVER (PARTITION BY phrase_id ORDER BY round(score, 6) DESC, article_id)::INT AS pos,
    article_id, score
FROM scored
QUALIFY pos <= 10
"""
