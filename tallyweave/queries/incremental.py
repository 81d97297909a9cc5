"""Queries that update stored counts and joins incrementally, in batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from tallyweave.incremental import daily, edits, joins, word_counts
from tallyweave.incremental.periods import build_equal_periods
from tallyweave.plans.scratch import new_scratch_path
from tallyweave.queries.shared_sql import TOKENS_SQL, words_sql
from tallyweave.sources.store import Store
from tallyweave.sources.tables import read_table


def incremental_word_count(
    spark: SparkSession, data_dir: str, batches: int = 4
) -> DataFrame:
    """Load the lines in batches ordered by ``received_at`` and return the stored word counts."""
    lines = read_table(spark, data_dir, "text_lines")
    store = Store(spark, new_scratch_path(spark, "word-counts"))
    word_counts.load_history(
        store, lines, build_equal_periods(lines, "received_at", batches)
    )
    return store.read(word_counts.COUNTS)


INCREMENTAL_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM {TOKENS_SQL}
GROUP BY word
"""


def recount_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's stored count before and after applying the line edits."""
    lines = read_table(spark, data_dir, "text_lines")
    store = Store(spark, new_scratch_path(spark, "edited-counts"))
    edits.initialize_counts(store, lines)
    old_counts = store.read(edits.COUNTS_TABLE)
    edits.apply_edits(
        store, "line-edits", lines, read_table(spark, data_dir, "line_edits")
    )
    return edits.compare_counts(old_counts, store.read(edits.COUNTS_TABLE))


RECOUNT_AFTER_EDITS_SQL = f"""
WITH originals AS (
    SELECT DISTINCT line_id, line FROM text_lines
), winners AS (
    FROM line_edits QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY edited_at DESC, edit_id DESC) = 1
), versions AS (
    SELECT false AS edited, line FROM originals
    UNION ALL SELECT true, line FROM originals ANTI JOIN winners USING (line_id)
    UNION ALL SELECT true, new_line FROM winners
)
SELECT word, count(*) FILTER (NOT edited) AS old_cnt, count(*) FILTER (edited) AS new_cnt
FROM (SELECT edited, unnest({words_sql("line")}) AS word FROM versions)
GROUP BY word
"""


def daily_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts per ``written_at`` date from a table partitioned by day."""
    store = Store(spark, new_scratch_path(spark, "daily-counts"))
    daily.rebuild_daily_counts(store, read_table(spark, data_dir, "text_lines"))
    return daily.read_daily_counts(store)


DAILY_WORD_COUNTS_SQL = f"""
SELECT written_at::DATE AS written_on, word, count(*) AS cnt, count(DISTINCT article_id) AS article_count
FROM {TOKENS_SQL}
GROUP BY ALL
"""


def incremental_join(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Load both inputs in batches and return the stored join. ``joined_at`` is the later of the two timestamps."""
    left = read_table(spark, data_dir, "left_records").select("k", "lv", "left_at")
    right = read_table(spark, data_dir, "right_records").select("k", "rv", "right_at")
    periods = build_equal_periods(
        left.select("left_at").union(right.select("right_at")), "left_at", batches
    )
    store = Store(spark, new_scratch_path(spark, "join"))
    joins.load_history(store, left, right, "k", "left_at", "right_at", periods)
    return store.read(joins.PAIRS).select(
        "k", "lv", "rv", greatest("left_at", "right_at").alias("joined_at")
    )


INCREMENTAL_JOIN_SQL = """
SELECT k, lv, rv, greatest(left_at, right_at) AS joined_at FROM left_records JOIN right_records USING (k)
"""
