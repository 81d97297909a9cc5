"""Streaming inner joins, appended to the ``pairs`` table of a store."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, floor, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tallyweave.functions.clock import wall_seconds
from tallyweave.functions.columns import filter_not_null
from tallyweave.incremental.joins import LEFT, PAIRS, RIGHT
from tallyweave.operators.joins import (
    Keys,
    inner_join_within,
    make_stream_static_join,
    normalize_key_names,
)
from tallyweave.plans.prefilter import prefilter_by_keys
from tallyweave.sources.store import Commit, Store, partitioned_by
from tallyweave.streaming.sink import start_store_sink

TIME_SLOT_COLUMN = "time_slot"
_TOLERANCES_PER_SLOT = 6
_SHORTEST_SLOT = timedelta(hours=1)


def join_stream_to_table(
    stream: DataFrame,
    table: DataFrame,
    on: Keys,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Join each micro-batch of ``stream`` to a static ``table``.

    If the table is large, only rows that may match the batch are shuffled, and the batch's hot keys are salted.
    """
    join = make_stream_static_join(table, on)
    return start_store_sink(
        stream,
        store,
        lambda commit, batch: commit.append(PAIRS, join(batch)),
        every=every,
    )


def join_streams(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    left_time: str,
    right_time: str,
    tolerance: timedelta,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Join two streams on matching keys where their ``timestamp_ntz`` event times are within ``tolerance``.

    Late rows must still find their matches, so no row can ever be evicted. Spark's built-in stream-stream join
    would therefore hold both streams in executor state, with all rows of a hot key in one task. Instead, rows
    seen so far are kept in the store as Parquet tables partitioned by time slot. Each batch reads only the
    partitions its rows can match, however far apart they are, and its hot keys are salted.
    """
    keys = normalize_key_names(on)
    join = partial(
        inner_join_within,
        on=keys,
        left_time=left_time,
        right_time=right_time,
        tolerance=tolerance,
    )
    slot_seconds = max(_TOLERANCES_PER_SLOT * tolerance, _SHORTEST_SLOT).total_seconds()

    def to_slot(timestamp: Column) -> Column:
        return floor(wall_seconds(timestamp) / slot_seconds)

    def append_side(
        commit: Commit, side: str, batch: DataFrame, time_col: str
    ) -> DataFrame:
        rows = filter_not_null(batch.select(f"{side}.*"), [*keys, time_col]).withColumn(
            TIME_SLOT_COLUMN, to_slot(col(time_col))
        )
        return commit.append(side, rows, _write_partitioned_by_slot).drop(
            TIME_SLOT_COLUMN
        )

    def read_candidates(
        commit: Commit, side: str, new_rows: DataFrame, time_col: str
    ) -> DataFrame:
        slot_bounds = array(
            to_slot(col(time_col) - lit(tolerance)),
            to_slot(col(time_col) + lit(tolerance)),
        )
        # Collects one row per slot, so the size is bounded by the time range, not the batch size.
        slots = [
            row[0] for row in new_rows.select(explode(slot_bounds)).distinct().collect()
        ]
        return prefilter_by_keys(
            commit.read_partitions(side, TIME_SLOT_COLUMN, slots).drop(
                TIME_SLOT_COLUMN
            ),
            new_rows,
            keys,
        )

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        """Join old left rows to new right rows and new left rows to all right rows, emitting each pair once."""
        new_right = append_side(commit, RIGHT, batch, right_time)
        old_left = (
            read_candidates(commit, LEFT, new_right, right_time)
            if commit.has_table(LEFT)
            else None
        )
        new_left = append_side(commit, LEFT, batch, left_time)
        pairs = join(new_left, read_candidates(commit, RIGHT, new_left, left_time))
        commit.append(
            PAIRS,
            pairs if old_left is None else pairs.unionByName(join(old_left, new_right)),
        )

    combined_stream = left.select(struct("*").alias(LEFT)).unionByName(
        right.select(struct("*").alias(RIGHT)), allowMissingColumns=True
    )
    return start_store_sink(combined_stream, store, write_batch, every=every)


def _write_partitioned_by_slot(rows: DataFrame, path: str) -> None:
    """Write rows partitioned by slot, rebalancing so small slots get one file and large ones are split across tasks."""
    partitioned_by(TIME_SLOT_COLUMN)(rows.hint("rebalance", TIME_SLOT_COLUMN), path)
