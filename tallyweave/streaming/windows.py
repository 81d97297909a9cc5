"""Word counts over event-time windows on ``written_at``.

No watermark is used, because it would make the result depend on the order in which lines are read. Instead, each
batch's counts are added to the stored counts, which also keeps closed windows out of executor memory.
"""

from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from tallyweave.functions.clock import wall_time
from tallyweave.operators.counting import word_count
from tallyweave.operators.vocabulary import top_words
from tallyweave.sources.store import Commit, Store
from tallyweave.streaming.sink import start_store_sink

HOURLY_COUNTS = "hourly_counts"
SET_ASIDE = "set_aside"
SLOT_COUNTS = "slot_counts"
TOP_WORDS = "top_words"
_MAX_GAPS = 16


def count_hourly_words(
    lines: DataFrame,
    store: Store,
    max_delay: timedelta = timedelta(hours=24),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``cnt`` per ``hour_start`` and ``word`` in the store's ``hourly_counts``, windowed by ``written_at``.

    Lines with a null ``written_at``, or a ``received_at`` more than ``max_delay`` after it, are quarantined in
    the ``set_aside`` table with ``reason`` set to ``undated`` or ``late``.
    """
    written_at = col("written_at")
    is_late = col("received_at") - written_at > lit(max_delay)
    reason = when(written_at.isNull(), "undated").when(is_late, "late")

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        counts = _slot_counts(
            batch.filter(reason.isNull()), timedelta(hours=1), "hour_start"
        )
        commit.upsert(HOURLY_COUNTS, counts, ["hour_start", "word"], {"cnt": "sum"})
        commit.append(
            SET_ASIDE, batch.filter(reason.isNotNull()).withColumn("reason", reason)
        )

    return start_store_sink(lines, store, write_batch, every=every)


def track_top_words(
    lines: DataFrame,
    store: Store,
    k: int = 20,
    length: timedelta = timedelta(hours=24),
    slide: timedelta = timedelta(hours=6),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``k`` most frequent words per sliding window in the store's ``top_words``.

    Words are counted once, in tumbling slots of duration ``slide``. Each batch then re-ranks only the windows
    containing its lines, however late they arrive, using the stored counts of those windows' slots.
    """
    if length % slide:
        raise ValueError("a window's length must be a whole number of slides")

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        commit.upsert(
            SLOT_COUNTS,
            _slot_counts(batch, slide, "slot"),
            ["slot", "word"],
            {"cnt": "sum"},
        )
        counts = _affected_window_counts(commit.read(SLOT_COUNTS), batch, length, slide)
        commit.upsert(
            TOP_WORDS, top_words(counts, ["window_start"], k), ["window_start", "pos"]
        )

    return start_store_sink(
        lines.select("written_at", "line"), store, write_batch, every=every
    )


def _slot_counts(lines: DataFrame, length: timedelta, slot_col: str) -> DataFrame:
    slot = _window_start("written_at", length, length).alias(slot_col)
    return word_count(lines.select(slot, "line"), by=[slot_col])


def _affected_window_counts(
    slot_counts: DataFrame, lines: DataFrame, length: timedelta, slide: timedelta
) -> DataFrame:
    """Sum slot counts into total word counts for each window that contains any of ``lines``."""
    # Collects one row per window, so the size is bounded by the time range, not the data volume.
    affected_windows = (
        lines.select(_window_start("written_at", length, slide))
        .toDF("window_start")
        .distinct()
        .toArrow()
    )
    if starts := affected_windows["window_start"].to_pylist():
        slot_counts = slot_counts.filter(_slot_pushdown_filter(sorted(starts), length))
    return (
        slot_counts.select(
            _window_start("slot", length, slide).alias("window_start"), "word", "cnt"
        )
        .join(
            broadcast(lines.sparkSession.createDataFrame(affected_windows)),
            "window_start",
            "left_semi",
        )
        .groupBy("window_start", "word")
        .agg(F.sum("cnt").alias("cnt"))
    )


def _slot_pushdown_filter(starts: list[datetime], length: timedelta) -> Column:
    """Build a pushdown predicate on ``slot`` that skips the widest gaps between windows, e.g. from late data."""
    gaps = [
        (start + length, next_start)
        for start, next_start in pairwise(starts)
        if next_start - start > length
    ]
    widest_gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[:_MAX_GAPS])
    edges = [starts[0], *(edge for gap in widest_gaps for edge in gap)]
    bounds = [*map(wall_time, edges), wall_time(starts[-1]) + lit(length)]
    slot = col("slot")
    return reduce(
        or_,
        (
            (slot >= start) & (slot < end)
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ),
    )


def _window_start(time_col: str, length: timedelta, slide: timedelta) -> Column:
    intervals = [
        f"{duration // timedelta(microseconds=1)} microseconds"
        for duration in (length, slide)
    ]
    return window(time_col, *intervals)["start"]
