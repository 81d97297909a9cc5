from collections import Counter
from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.sql.functions import col

from tallyweave.incremental import daily, edits, joins, word_counts
from tallyweave.incremental.periods import build_equal_periods, build_periods_from_cuts
from tallyweave.plans.prefilter import filter_by_ids
from tallyweave.plans.scratch import materialize
from tallyweave.queries.incremental import INCREMENTAL_WORD_COUNT_SQL
from tallyweave.queries.joins import INNER_JOIN_SQL
from tallyweave.sources.store import Commit
from tallyweave.sources.tables import SCHEMAS, read_table
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    count_words,
    final_plan,
    stop_at_batch,
)

PERIODS = build_periods_from_cuts(
    [datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 10, 4)]
)


def day(day_of_month: int | None) -> datetime | None:
    return day_of_month and datetime(2025, 1, day_of_month, 23, 59)


def create_timestamped_lines_df(spark, rows):
    timestamped_rows = [
        (day(day_of_month), article_id, line) for day_of_month, article_id, line in rows
    ]
    return spark.createDataFrame(
        timestamped_rows, "written_at timestamp_ntz, article_id long, line string"
    )


@pytest.mark.parametrize("days", [[], [None], [5, 5], [1, None, 2, 3, 9]])
def test_equal_periods_cover_each_row_exactly_once(spark, days):
    lines = create_timestamped_lines_df(
        spark, [(day_of_month, 1, "x") for day_of_month in days]
    )
    periods = build_equal_periods(lines, "written_at", 4)
    assert len(periods) == 4
    assert sum(
        (collect_multiset(period.rows_of(lines, "written_at")) for period in periods),
        Counter(),
    ) == collect_multiset(lines)


def test_interrupted_word_count_stays_readable_and_resumes(spark, awkward_dir, store):
    lines = read_table(spark, awkward_dir, "text_lines")
    with stop_at_batch(1):
        word_counts.load_history(store, lines, PERIODS)
    first_batch = [
        row.line for row in lines.collect() if row.received_at < PERIODS[0].end
    ]
    assert dict(store.read("counts").select("word", "cnt").collect()) == count_words(
        first_batch
    )

    word_counts.load_history(store, lines, PERIODS)
    assert not word_counts.load_text_batch(store, PERIODS[1].batch_id, lines)
    assert_matches_sql(store.read("counts"), INCREMENTAL_WORD_COUNT_SQL, awkward_dir)
    word_counts.load_history(
        store, lines, build_periods_from_cuts([datetime(2025, 3, 11)])
    )
    assert_matches_sql(store.read("counts"), INCREMENTAL_WORD_COUNT_SQL, awkward_dir)


def test_incremental_word_count_loads_new_rows_and_rejects_late_rows(
    spark, awkward_dir, store
):
    lines = read_table(spark, awkward_dir, "text_lines")
    for source_snapshot in (lines.limit(0), PERIODS[0].rows_of(lines, "received_at")):
        word_counts.load_history(store, source_snapshot, PERIODS)
    with stop_at_batch(3):
        word_counts.load_history(
            store, lines, build_equal_periods(lines, "received_at", 4)
        )
    word_counts.load_history(store, lines, build_equal_periods(lines, "received_at", 3))
    assert_matches_sql(store.read("counts"), INCREMENTAL_WORD_COUNT_SQL, awkward_dir)
    with pytest.raises(ValueError, match="but now there are"):
        word_counts.load_history(
            store, lines.union(lines.filter("line_id = 1")), PERIODS
        )


def test_incremental_join_loads_new_rows(spark, awkward_dir, store):
    left, right = (
        read_table(spark, awkward_dir, name)
        for name in ("left_records", "right_records")
    )
    initial_inputs = PERIODS[0].rows_of(left, "left_at"), PERIODS[0].rows_of(
        right, "right_at"
    )
    joins.load_history(store, *initial_inputs, "k", "left_at", "right_at", PERIODS)
    with stop_at_batch(1):
        joins.load_history(store, left, right, "k", "left_at", "right_at", PERIODS)
    joins.load_history(
        store,
        left,
        right,
        "k",
        "left_at",
        "right_at",
        build_equal_periods(left, "left_at", 2),
    )
    assert_matches_sql(
        store.read("pairs").select("k", "lv", "rv"), INNER_JOIN_SQL, awkward_dir
    )


def test_batch_joins_history_without_shuffle(spark, store, as_if_large):
    plans, original_append = [], Commit.append

    def recording_append(commit, name, df, *layout):
        if name == joins.PAIRS:
            plans.append(final_plan(df))
        return original_append(commit, name, df, *layout)

    left, right = (
        spark.range(50).selectExpr("id AS k", "id % 2 AS j", f"-id AS {name}")
        for name in ("lv", "rv")
    )
    early_compaction = mock.patch("tallyweave.sources.store.APPENDED_FOLD_WIDTH", 2)
    with mock.patch.object(Commit, "append", recording_append), early_compaction:
        for batch_id in range(3):
            joins.load_join_batch(store, str(batch_id), left, right, ["k", "j"])
    assert plans[-1].count("SortMergeJoin") == 4 and "Exchange" not in plans[-1]
    assert collect_multiset(store.read("pairs")) == {
        (k, k % 2, -k, -k): 9 for k in range(50)
    }


def test_interrupted_join_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, store
):
    left, right = (
        read_table(spark, awkward_dir, name)
        for name in ("left_records", "right_records")
    )
    with stop_at_batch(1):
        joins.load_history(store, left, right, "k", "left_at", "right_at", PERIODS)
    partial_result = store.read("pairs")
    assert collect_multiset(partial_result) == collect_multiset(
        PERIODS[0]
        .rows_of(left, "left_at")
        .join(PERIODS[0].rows_of(right, "right_at"), "k")
    )

    joins.load_history(store, left, right, "k", "left_at", "right_at", PERIODS)
    assert not joins.load_join_batch(
        store, store.snapshot().batches[2], left, right, "k"
    )
    assert_matches_sql(
        store.read("pairs").select("k", "lv", "rv"), INNER_JOIN_SQL, awkward_dir
    )
    assert set(partial_result.inputFiles()) < set(store.read("pairs").inputFiles())


def test_handles_late_duplicate_and_conflicting_edits(spark, store):
    lines = spark.createDataFrame(
        [(1, "a b"), (1, "a b"), (2, "b c"), (3, None)], "line_id long, line string"
    )

    def apply_and_read_counts(batch_id, rows):
        batch = [
            (edit_id, line_id, day(day_of_month), text)
            for edit_id, line_id, day_of_month, text in rows
        ]
        edits.apply_edits(
            store, batch_id, lines, spark.createDataFrame(batch, SCHEMAS["line_edits"])
        )
        return dict(store.read("counts").collect())

    edits.initialize_counts(store, lines)
    first_batch = [
        (1, 1, 5, "x"),
        (2, 1, 5, "y y"),
        (3, 2, 5, None),
        (4, 9, 5, "b"),
        (5, 8, 5, None),
    ]
    assert apply_and_read_counts("first", first_batch) == {"y": 2, "b": 1}
    assert apply_and_read_counts(
        "again and late", [*first_batch, (6, 1, 4, "stale"), (7, 2, 4, "stale")]
    ) == {"y": 2, "b": 1}
    assert apply_and_read_counts(
        "newer", [(8, 1, 6, "z"), (9, 2, 6, "c"), (10, 9, 6, None)]
    ) == {"z": 1, "c": 1}


def test_edit_writes_only_nonzero_count_deltas(spark, store):
    lines = spark.range(500).selectExpr("id AS line_id", "concat('same w', id) AS line")
    edits.initialize_counts(store, lines)
    edits.apply_edits(
        store,
        "one",
        lines,
        spark.createDataFrame([(1, 7, day(1), "same w8")], SCHEMAS["line_edits"]),
    )
    assert dict(
        spark.read.parquet(store.snapshot().folders("counts")[-1]).collect()
    ) == {"w7": -1, "w8": 1}
    assert dict(
        store.read("counts").filter("word IN ('same', 'w7', 'w8')").collect()
    ) == {"same": 500, "w8": 2}


def test_id_range_predicates_are_pushed_down_to_scan(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    ids = spark.createDataFrame([(-(2**63),), (3,), (5,), (2**63 - 1,)], "id long")
    filtered_df = filter_by_ids(materialize(spark.range(100)), ids, "id")
    assert collect_multiset(filtered_df) == {(3,): 1, (5,): 1}
    assert "And(GreaterThanOrEqual(id,3),LessThanOrEqual(id,5))" in final_plan(
        filtered_df
    )


def test_daily_rebuild_overwrites_only_selected_partitions(spark, store):
    initial_rows = [
        (1, 1, "a"),
        (2, 1, "b"),
        (3, 1, "c"),
        (4, 1, "d"),
        (None, None, "n"),
    ]
    daily.rebuild_daily_counts(store, create_timestamped_lines_df(spark, initial_rows))
    initial_counts = collect_multiset(daily.read_daily_counts(store))
    initial_files = set(daily.read_daily_counts(store).inputFiles())
    updated_lines = create_timestamped_lines_df(
        spark, [(1, 1, "ignored"), (2, 1, "b b"), (2, 2, "b"), (None, 1, "ignored")]
    )

    with stop_at_batch(1):
        daily.rebuild_daily_counts(
            store, updated_lines, daily.day_range(date(2025, 1, 2), date(2025, 1, 3))
        )
    assert collect_multiset(daily.read_daily_counts(store)) == initial_counts

    daily.rebuild_daily_counts(
        store, updated_lines, daily.day_range(date(2025, 1, 2), date(2025, 1, 3))
    )
    assert collect_multiset(daily.read_daily_counts(store)) == Counter(
        [
            (date(2025, 1, 1), "a", 1, 1),
            (date(2025, 1, 2), "b", 3, 2),
            (date(2025, 1, 4), "d", 1, 1),
            (None, "n", 1, 0),
        ]
    )
    assert len(initial_files & set(daily.read_daily_counts(store).inputFiles())) == 3
    single_day_counts = daily.read_daily_counts(store).filter(
        col("written_on") == date(2025, 1, 2)
    )
    assert "PartitionFilters: [isnotnull(written_on" in final_plan(single_day_counts)


def test_rebuilding_days_with_late_data_matches_full_recompute(spark, store):
    initial_lines = create_timestamped_lines_df(
        spark, [(1, 1, "a"), (2, 1, "b"), (None, 1, "n")]
    )
    late_lines = create_timestamped_lines_df(
        spark, [(1, 2, "a"), (3, 2, "c"), (None, 2, "n")]
    )
    daily.rebuild_daily_counts(store, initial_lines)
    daily.rebuild_daily_counts(
        store, initial_lines.union(late_lines), daily.get_affected_days(late_lines)
    )
    assert collect_multiset(daily.read_daily_counts(store)) == collect_multiset(
        daily.daily_counts(initial_lines.union(late_lines))
    )
