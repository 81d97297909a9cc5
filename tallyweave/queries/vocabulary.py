"""Vocabulary reports on the text lines: overall, per feed, per day and per topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyweave.operators import corpus, vocabulary, word_lists
from tallyweave.operators.counting import word_count
from tallyweave.operators.keywords import distinctive_words
from tallyweave.operators.similarity import vocabulary_similarity
from tallyweave.queries.counting import WORD_COUNT_SQL
from tallyweave.queries.shared_sql import (
    DATED_COUNTS_SQL,
    FEED_COUNTS_SQL,
    TOKENS_SQL,
    words_sql,
)
from tallyweave.sources.tables import read_table


def _feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(read_table(spark, data_dir, "text_lines"), by=["feed"])


def top_words_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each feed."""
    return vocabulary.top_words(_feed_counts(spark, data_dir), ["feed"], 10)


TOP_WORDS_PER_FEED_SQL = f"""
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY cnt DESC, word)::INT AS pos, word, cnt
FROM {FEED_COUNTS_SQL}
QUALIFY pos <= 10
"""


def ranked_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by descending count, with their cumulative share of all tokens."""
    return vocabulary.ranked_vocabulary(
        word_count(read_table(spark, data_dir, "text_lines"))
    )


RANKED_VOCABULARY_SQL = f"""
SELECT word, cnt, row_number() OVER ranked AS pos, (sum(cnt) OVER ranked / sum(cnt) OVER ())::DOUBLE AS coverage
FROM ({WORD_COUNT_SQL})
WINDOW ranked AS (ORDER BY cnt DESC, word)
"""


def frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each frequency, count the words that occur exactly that often and at least that often."""
    counts = word_count(read_table(spark, data_dir, "text_lines"))
    return vocabulary.frequency_spectrum(counts).drop("tokens_at_least")


FREQUENCY_SPECTRUM_SQL = f"""
SELECT cnt, count(*) AS distinct_words, (sum(count(*)) OVER (ORDER BY cnt DESC))::BIGINT AS words_at_least
FROM ({WORD_COUNT_SQL})
GROUP BY cnt
"""


def zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each feed's word frequencies; a steeper slope means more skew."""
    return vocabulary.zipf_fit(_feed_counts(spark, data_dir), ["feed"])


ZIPF_FIT_SQL = f"""
SELECT feed, count(*) AS distinct_words, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM (
    SELECT feed, ln(cnt) AS y, ln(row_number() OVER (PARTITION BY feed ORDER BY cnt DESC)) AS x
    FROM {FEED_COUNTS_SQL}
)
GROUP BY feed
HAVING count(*) >= 2
"""


def normalized_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words after normalizing case and Unicode form, trimming punctuation and removing stop words."""
    stop_words = read_table(spark, data_dir, "lexicon").filter(
        col("category") == "stop"
    )
    return word_lists.normalized_counts(
        word_count(read_table(spark, data_dir, "text_lines")), stop_words
    )


_NORMALIZED_SQL = (
    r"regexp_replace(nfc_normalize(lower(word)), '^\p{P}+|\p{P}+$', '', 'g')"
)

NORMALIZED_WORD_COUNT_SQL = f"""
SELECT folded AS word, sum(cnt)::BIGINT AS cnt, count(*) AS spellings
FROM (SELECT {_NORMALIZED_SQL} AS folded, cnt FROM ({WORD_COUNT_SQL}))
ANTI JOIN (SELECT {_NORMALIZED_SQL} AS folded FROM lexicon WHERE category = 'stop') USING (folded)
WHERE folded <> ''
GROUP BY folded
"""


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, blank lines, tokens and distinct words per feed and day, per feed and overall."""
    return corpus.corpus_totals(read_table(spark, data_dir, "text_lines"))


CORPUS_TOTALS_SQL = f"""
SELECT CASE grouping(feed, written_on) WHEN 0 THEN 'feed_day' WHEN 1 THEN 'feed' ELSE 'all' END AS grain,
    feed, written_on, count(*) AS line_rows, count(*) FILTER (len(ws) = 0) AS blank_rows,
    coalesce(sum(len(ws)), 0)::BIGINT AS tokens,
    coalesce(list_unique(flatten(list(ws))), 0)::BIGINT AS distinct_words
FROM (SELECT feed, written_at::DATE AS written_on, coalesce({words_sql("line")}, []) AS ws FROM text_lines)
GROUP BY ROLLUP (feed, written_on)
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of new words and the cumulative vocabulary size for each day."""
    return corpus.vocabulary_growth(
        corpus.dated_word_counts(read_table(spark, data_dir, "text_lines"))
    )


VOCABULARY_GROWTH_SQL = f"""
SELECT written_on, sum(cnt)::BIGINT AS tokens, count(*) AS distinct_words, count(*) FILTER (is_new) AS new_words,
    (sum(count(*) FILTER (is_new)) OVER (ORDER BY written_on))::BIGINT AS vocabulary
FROM (SELECT *, written_on = min(written_on) OVER (PARTITION BY word) AS is_new FROM {DATED_COUNTS_SQL})
GROUP BY written_on
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words seen five or more times in a day whose token share at least tripled from the previous day."""
    return corpus.trending_words(
        corpus.dated_word_counts(read_table(spark, data_dir, "text_lines"))
    )


TRENDING_WORDS_SQL = f"""
WITH counts AS {DATED_COUNTS_SQL}, days AS (SELECT written_on, sum(cnt) AS tokens FROM counts GROUP BY ALL)
SELECT now.written_on, now.word, now.cnt, coalesce(earlier.cnt, 0) AS prev_cnt,
    (now.cnt * yesterday.tokens / ((prev_cnt + 1) * today.tokens))::DOUBLE AS growth
FROM counts AS now
JOIN days AS today ON today.written_on = now.written_on
JOIN days AS yesterday ON yesterday.written_on = now.written_on - 1
LEFT JOIN counts AS earlier ON earlier.written_on = now.written_on - 1 AND earlier.word = now.word
WHERE now.cnt >= 5 AND now.cnt * yesterday.tokens >= 3 * (prev_cnt + 1) * today.tokens
"""


def feed_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's twenty most distinctive words relative to the rest of the corpus."""
    return distinctive_words(_feed_counts(spark, data_dir), "feed")


FEED_KEYWORDS_SQL = f"""
WITH counts AS (
    SELECT *, (sum(cnt) OVER (PARTITION BY word) - cnt)::BIGINT AS other_cnt,
        sum(cnt) OVER (PARTITION BY feed) AS inside, sum(cnt) OVER () AS total
    FROM {FEED_COUNTS_SQL}
)
SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY cnt / (other_cnt + 1) DESC, word)::INT AS pos,
    word, cnt, other_cnt, ((cnt / inside) / ((other_cnt + 1) / (total - inside + 1)))::DOUBLE AS ratio
FROM counts
WHERE cnt >= 3
QUALIFY pos <= 20
"""


def feed_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared word count and the Jaccard and cosine similarity for each pair of feed vocabularies."""
    return vocabulary_similarity(_feed_counts(spark, data_dir), "feed")


FEED_SIMILARITY_SQL = f"""
WITH counts AS (
    SELECT *, count(*) OVER whole AS size, sum(cnt * cnt) OVER whole AS squares
    FROM {FEED_COUNTS_SQL}
    WINDOW whole AS (PARTITION BY feed)
)
SELECT a.feed AS feed_a, b.feed AS feed_b, count(*) AS shared_words,
    count(*) / (min(a.size + b.size) - count(*)) AS jaccard,
    sum(a.cnt * b.cnt) / sqrt(min(a.squares * b.squares)) AS cosine
FROM counts AS a JOIN counts AS b ON a.word = b.word AND a.feed < b.feed
GROUP BY ALL
"""


def word_count_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per article topic, with the number of articles that contain each word."""
    lines = read_table(spark, data_dir, "text_lines")
    articles = read_table(spark, data_dir, "articles")
    return word_lists.word_count_by_topic(lines, articles)


WORD_COUNT_BY_TOPIC_SQL = f"""
SELECT topic, word, count(*) AS cnt, count(DISTINCT article_id) AS article_count
FROM {TOKENS_SQL} JOIN articles USING (article_id)
GROUP BY ALL
"""


def lexicon_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match counts and weighted scores per feed and lexicon category."""
    lines = read_table(spark, data_dir, "text_lines")
    lexicon = read_table(spark, data_dir, "lexicon")
    return word_lists.category_totals(lines, lexicon, "feed")


LEXICON_CATEGORY_TOTALS_SQL = f"""
SELECT feed, category, count(*) AS hits, count(DISTINCT word) AS distinct_words,
    sum(coalesce(weight, 0))::BIGINT AS score
FROM {TOKENS_SQL} JOIN (SELECT DISTINCT * FROM lexicon) USING (word)
GROUP BY ALL
"""
