"""N-gram, co-occurrence, collocation and phrase queries over ``text_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.operators import phrases, sequences
from tallyweave.queries.shared_sql import TOKEN_POSITIONS_SQL, words_sql
from tallyweave.sources.tables import read_table


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of the bigrams and trigrams that occur at least twice."""
    return sequences.ngram_counts(read_table(spark, data_dir, "text_lines"))


NGRAM_COUNTS_SQL = f"""
SELECT n, ngram, count(*) AS cnt
FROM (SELECT unnest([2, 3]) AS n, unnest([w0 || ' ' || w1, w0 || ' ' || w1 || ' ' || w2]) AS ngram FROM {TOKEN_POSITIONS_SQL})
WHERE ngram IS NOT NULL
GROUP BY ALL
HAVING cnt >= 2
"""


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of the word pairs that co-occur within three positions at least twice."""
    return sequences.cooccurrence_counts(read_table(spark, data_dir, "text_lines"))


WORD_COOCCURRENCE_SQL = f"""
SELECT least(w0, later) AS word_a, greatest(w0, later) AS word_b, count(*) AS cnt
FROM (SELECT w0, unnest([w1, w2, w3]) AS later FROM {TOKEN_POSITIONS_SQL})
WHERE later IS NOT NULL
GROUP BY ALL
HAVING cnt >= 2
"""


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify collocations by computing the lift of bigrams that occur at least five times."""
    return sequences.collocations(read_table(spark, data_dir, "text_lines"))


COLLOCATIONS_SQL = f"""
SELECT w0 AS first_word, w1 AS second_word, cnt,
    (cnt * sum(cnt) OVER () / (sum(cnt) OVER (PARTITION BY w0) * sum(cnt) OVER (PARTITION BY w1)))::DOUBLE AS lift
FROM (SELECT w0, w1, count(*) AS cnt FROM {TOKEN_POSITIONS_SQL} WHERE w1 IS NOT NULL GROUP BY ALL)
QUALIFY cnt >= 5
"""


def phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved phrase's exact match count, matching line count and first matching line ID."""
    return phrases.phrase_counts(
        read_table(spark, data_dir, "text_lines"),
        read_table(spark, data_dir, "phrases"),
    )


PHRASE_COUNTS_SQL = f"""
WITH terms AS (
    SELECT phrase_id, len(ws) AS size, unnest(ws) AS term, generate_subscripts(ws, 1) AS nth
    FROM (SELECT phrase_id, {words_sql("phrase")} AS ws FROM phrases)
), found AS (
    SELECT phrase_id, row_no, line_id
    FROM {TOKEN_POSITIONS_SQL} JOIN terms ON w0 = term
    GROUP BY phrase_id, row_no, line_id, place - nth, size
    HAVING count(*) = size
)
SELECT phrase_id, count(row_no) AS hits, count(DISTINCT row_no) AS line_rows, min(line_id) AS first_line_id
FROM phrases LEFT JOIN found USING (phrase_id)
GROUP BY phrase_id
"""
