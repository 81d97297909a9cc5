"""Queries that count, sum, sort and write key-value data."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.jobs import merge_runs
from tallyweave.operators import count_runs, counting, layout
from tallyweave.plans.ranking import with_position
from tallyweave.plans.scratch import new_scratch_path
from tallyweave.queries.shared_sql import TOKENS_SQL, words_sql
from tallyweave.sources import key_values
from tallyweave.sources.shards import read_shards, write_shards
from tallyweave.sources.tables import read_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in ``text_lines``."""
    return counting.word_count(read_table(spark, data_dir, "text_lines"))


WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM {TOKENS_SQL} GROUP BY word"


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token with its line ID, its feed and a count of 1."""
    return counting.word_pairs(
        read_table(spark, data_dir, "text_lines"), keep=["line_id", "feed"]
    )


TOKENIZE_SQL = f"SELECT line_id, feed, word, 1::BIGINT AS cnt FROM {TOKENS_SQL}"


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ``(word, 1)`` pair for each token, the input format for sums and merges."""
    return counting.word_pairs(read_table(spark, data_dir, "text_lines"))


WORD_PAIRS_SQL = f"SELECT word, 1::BIGINT AS cnt FROM {TOKENS_SQL}"


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 64-bit sum of each key's signed weights."""
    return counting.sum_by_key(read_table(spark, data_dir, "word_weights"))


SUM_BY_KEY_SQL = "SELECT word, sum(cnt)::BIGINT AS cnt FROM word_weights GROUP BY word"


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the word counts of ``text_lines`` and ``documents`` with the externally produced ``word_weights``."""
    return counting.merge_counts(
        counting.word_count(read_table(spark, data_dir, "text_lines")),
        counting.word_count(read_table(spark, data_dir, "documents"), "text"),
        read_table(spark, data_dir, "word_weights"),
    )


MERGE_COUNTS_SQL = f"""
SELECT word, sum(cnt)::BIGINT AS cnt
FROM (
    SELECT word, 1 AS cnt FROM {TOKENS_SQL}
    UNION ALL SELECT unnest({words_sql("text")}), 1 FROM documents
    UNION ALL SELECT word, cnt FROM word_weights
)
GROUP BY word
"""


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the weights globally by key and add each row's position."""
    weights = read_table(spark, data_dir, "word_weights").select("word", "cnt")
    return with_position(layout.sort_by_key(weights)).select("pos", "word", "cnt")


def partition_by_key(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Write the left records as sorted shards partitioned by key, and return each row with its shard and position."""
    path = new_scratch_path(spark, "shards")
    records = read_table(spark, data_dir, "left_records").select("k", "lv")
    write_shards(layout.partition_by_key(records, shards, "k"), path)
    return read_shards(spark, path)


def write_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weights as tab-separated text, quarantining invalid rows, and return the written lines."""
    path = new_scratch_path(spark, "weights")
    key_values.write_key_values(
        read_table(spark, data_dir, "word_weights"), path, quarantine=True
    )
    return key_values.read_parts(spark, path).select("line")


WRITE_KEY_VALUES_SQL = r"""
SELECT word || chr(9) || cnt AS line
FROM word_weights
WHERE cnt IS NOT NULL AND NOT regexp_matches(word, '[\t\r\n]')
"""


def merge_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the counts from each corpus's latest completed run and write them as sorted text."""
    return merge_runs.merge_count_files(
        read_table(spark, data_dir, "count_lines"), new_scratch_path(spark, "merged")
    )


_RUN_COUNTS_SQL = r"""
finished AS (
    SELECT corpus_id, min(run_no) AS first_run, max(run_no) AS last_run
    FROM count_lines WHERE file_name = '_SUCCESS' GROUP BY corpus_id
), run_counts AS (
    SELECT corpus_id, run_no, first_run, last_run, split_part(raw_line, chr(9), 1) AS word,
        sum(split_part(raw_line, chr(9), 2)::BIGINT)::BIGINT AS cnt
    FROM count_lines JOIN finished USING (corpus_id)
    WHERE left(file_name, 1) NOT IN ('_', '.') AND regexp_full_match(raw_line, '[^ \t\n\r\f]+\t[0-9]{1,15}')
    GROUP BY ALL
)"""

MERGE_COUNT_FILES_SQL = f"""
WITH {_RUN_COUNTS_SQL}
SELECT word, sum(cnt)::BIGINT AS cnt, count(*) AS corpora FROM run_counts WHERE run_no = last_run GROUP BY word
"""


def compare_count_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words whose counts differ between the first and last completed runs of each corpus."""
    return count_runs.compare_runs(read_table(spark, data_dir, "count_lines"))


COMPARE_COUNT_RUNS_SQL = f"""
WITH {_RUN_COUNTS_SQL}
SELECT corpus_id, word, earlier.cnt AS old_cnt, later.cnt AS new_cnt
FROM (FROM run_counts WHERE run_no = first_run AND run_no < last_run) AS earlier
FULL JOIN (FROM run_counts WHERE run_no = last_run AND run_no > first_run) AS later USING (corpus_id, word)
WHERE earlier.cnt IS DISTINCT FROM later.cnt
"""
