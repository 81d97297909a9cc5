"""Incrementally maintain a stored inner join as rows are appended to both inputs.

The store contains the rows loaded so far and their join result in ``pairs``. All tables are committed atomically, so
an interrupted load can't lose or duplicate a pair.

Each side is shuffled once, on write, into sorted buckets by join key. Later batches are joined to the history
bucket by bucket, without a shuffle. Rows whose keys are hot within their batch would skew a bucket, so they are
stored separately, along with a table of those keys, and joined with salting.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tallyweave.functions.columns import column, filter_not_null
from tallyweave.incremental.periods import Period, load_periods
from tallyweave.operators.joins import (
    Keys,
    inner_join,
    inner_join_unsalted,
    normalize_key_names,
)
from tallyweave.plans.prefilter import prefilter_by_keys
from tallyweave.plans.scratch import materialize, scratch_scope
from tallyweave.plans.sizes import shuffle_partitions
from tallyweave.plans.skew import lookup_join, pairs_per_task
from tallyweave.sources.shards import read_buckets, write_buckets
from tallyweave.sources.store import Commit, Store

LEFT, RIGHT, PAIRS = "left", "right", "pairs"

_MIN_HOT_KEY_ROWS = 100


@dataclass(frozen=True)
class _JoinSide:
    """Stored data for one side of the join: bucketed tables, hot-key rows and the hot keys themselves."""

    bucketed: list[DataFrame]
    hot: DataFrame
    hot_keys: DataFrame


def load_join_batch(
    store: Store, batch_id: str, left: DataFrame, right: DataFrame, on: Keys
) -> bool:
    """Load one batch of both sides. Returns False without writing if the batch was already applied.

    The store's bucket count is fixed by ``spark.sql.shuffle.partitions`` when the first batch is loaded.
    """
    return store.apply(
        batch_id,
        lambda commit: _append_join_delta(commit, left, right, normalize_key_names(on)),
    )


def load_history(
    store: Store,
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    left_time: str,
    right_time: str,
    periods: Sequence[Period],
) -> None:
    """Incrementally load both tables, one batch per period. Rerun to resume an interrupted load or pick up new rows."""

    def load_period(commit: Commit, period: Period) -> None:
        _append_join_delta(
            commit,
            period.rows_of(left, left_time),
            period.rows_of(right, right_time),
            normalize_key_names(on),
        )

    load_periods(
        store,
        left.select(left_time).union(right.select(right_time)),
        periods,
        load_period,
    )


def _append_join_delta(
    commit: Commit, left: DataFrame, right: DataFrame, keys: list[str]
) -> None:
    """Join existing left rows to new right rows, and new left rows to all right rows, appending each pair once."""
    spark = left.sparkSession

    def read_side(name: str) -> _JoinSide:
        bucketed = [read_buckets(spark, folder) for folder in commit.folders(name)]
        return _JoinSide(
            bucketed, commit.read(f"{name}_hot"), commit.read(f"{name}_hot_keys")
        )

    with scratch_scope():
        new_right = _write_join_side(commit, RIGHT, right, keys)
        pairs = (
            _pairs(read_side(LEFT), new_right, keys) if commit.has_table(LEFT) else []
        )
        pairs += _pairs(
            _write_join_side(commit, LEFT, left, keys), read_side(RIGHT), keys
        )
        commit.append(PAIRS, reduce(DataFrame.unionByName, pairs))


def _write_join_side(
    commit: Commit, name: str, df: DataFrame, keys: list[str]
) -> _JoinSide:
    spark = df.sparkSession
    df = filter_not_null(df, keys)
    num_buckets = commit.notes.setdefault("buckets", shuffle_partitions(spark))
    # A key is hot if it would double its bucket's size, or if that many rows on both sides would overload a join task.
    hot_threshold = min(
        max(df.count() / num_buckets, _MIN_HOT_KEY_ROWS),
        4 * sqrt(pairs_per_task(spark)),
    )
    key_counts = df.groupBy(*map(column, keys)).agg(count("*").alias("_rows"))
    hot_keys = commit.append(
        f"{name}_hot_keys",
        key_counts.filter(col("_rows") > hot_threshold).drop("_rows"),
    )
    hot_rows = commit.append(
        f"{name}_hot", lookup_join(df, hot_keys, keys, "left_semi")
    )
    bucket_writer = partial(write_buckets, key=keys, num_buckets=num_buckets)
    commit.append(name, lookup_join(df, hot_keys, keys, "left_anti"), bucket_writer)
    return _JoinSide(
        [read_buckets(spark, commit.folders(name)[-1])], hot_rows, hot_keys
    )


def _pairs(left: _JoinSide, right: _JoinSide, keys: list[str]) -> list[DataFrame]:
    """Return the partial joins: bucketed with bucketed, hot left with all right, and bucketed left with hot right."""

    def get_matching_rows(tables: list[DataFrame], hot_keys: DataFrame) -> DataFrame:
        """Materialize the rows matching ``hot_keys`` so Spark knows their size, usually small enough to broadcast."""
        candidates = prefilter_by_keys(
            reduce(DataFrame.unionByName, tables), hot_keys, keys
        )
        return materialize(lookup_join(candidates, hot_keys, keys, "left_semi"))

    parts = [
        inner_join_unsalted(left_df, right_df, keys)
        for left_df in left.bucketed
        for right_df in right.bucketed
    ]
    if not left.hot_keys.isEmpty():
        parts.append(
            inner_join(
                left.hot,
                get_matching_rows([*right.bucketed, right.hot], left.hot_keys),
                keys,
            )
        )
    if not right.hot_keys.isEmpty():
        parts.append(
            inner_join(
                get_matching_rows(left.bucketed, right.hot_keys), right.hot, keys
            )
        )
    return parts
