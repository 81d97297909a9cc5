"""Word counts partitioned by day, so that individual days can be rebuilt for late-arriving data.

Lines with a null ``written_at`` get their own partition, whose date is null in the table and ``None`` in Python.
"""

import uuid
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyweave.operators.counting import with_written_on, word_count
from tallyweave.sources.store import Commit, Store

DAILY_COUNTS = "daily_counts"


def daily_counts(lines: DataFrame) -> DataFrame:
    """Count occurrences (``cnt``) and distinct articles (``article_count``) per ``written_on`` and ``word``."""
    per_article = word_count(with_written_on(lines), by=["written_on", "article_id"])
    return per_article.groupBy("written_on", "word").agg(
        F.sum("cnt").alias("cnt"), count("article_id").alias("article_count")
    )


def rebuild_daily_counts(
    store: Store, lines: DataFrame, days: Collection[date | None] | None = None
) -> None:
    """Recompute ``days`` (all by default) from the full text and atomically overwrite their partitions.

    A rebuilt partition that no longer has any words is removed. Other partitions are left untouched.
    """
    if days is not None:
        lines = lines.filter(_build_date_filter(days))
    # Rebalance so that a small partition is written as one file and a large one is split across tasks.
    counts = daily_counts(lines).hint("rebalance", "written_on")

    def overwrite_partitions(commit: Commit) -> None:
        commit.replace_partitions(DAILY_COUNTS, counts, "written_on", days)

    store.apply(f"rebuild-{uuid.uuid4().hex}", overwrite_partitions)


def day_range(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def get_affected_days(late_lines: DataFrame) -> set[date | None]:
    """Return the days whose counts are invalidated by late-arriving lines."""
    return {
        row.written_on
        for row in with_written_on(late_lines).select("written_on").distinct().collect()
    }


def read_daily_counts(store: Store) -> DataFrame:
    """Read the daily counts table. Filtering on ``written_on`` prunes partitions."""
    return store.read(DAILY_COUNTS).select("written_on", "word", "cnt", "article_count")


def _build_date_filter(days: Collection[date | None]) -> Column:
    written_on = col("written_at").cast("date")
    dates = [day for day in days if day is not None]
    # The range predicate is pushed down to the scan; the IN list is not.
    in_dates = (
        written_on.between(min(dates), max(dates)) & written_on.isin(dates)
        if dates
        else lit(False)
    )
    return in_dates | col("written_at").isNull() if None in days else in_dates
