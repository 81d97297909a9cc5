"""Test streaming queries by interrupting them mid-batch, restarting them and comparing with a reference result."""

import os
from collections import Counter
from datetime import datetime, timedelta
from unittest import mock

import pytest

from tallyweave.sources.store import Commit
from tallyweave.sources.tables import read_table, stream_table
from tallyweave.sources.text import stream_lines
from tallyweave.streaming import counts, joins, windows
from tests.awkward_tables import write_table
from tests.support import (
    collect_multiset,
    count_words,
    split_words,
    stop_at_batch,
    write_files,
)

HOUR = timedelta(hours=1)


@pytest.fixture(
    params=[False, True], ids=["stopped_before_publishing", "stopped_after_publishing"]
)
def run_with_a_stop(request, store, configure):
    configure({"spark.sql.shuffle.partitions": "2"})

    def run(start_query):
        with stop_at_batch(1, published=request.param):
            start_query().awaitTermination()
        start_query().awaitTermination()
        snapshot = store.snapshot()
        assert snapshot.version >= 3 and snapshot.batches == [
            f"stream-{snapshot.version - 1}"
        ]

    return run


@pytest.fixture
def replay(spark, awkward_dir, tmp_path):
    """Return a factory for a table's rows and a stream that replays them in three batches, out of event-time order."""

    def replay_table(name):
        rows = read_table(spark, awkward_dir, name).collect()
        for part in range(3):
            write_table(tmp_path / name / f"{part}.parquet", name, rows[part::3])
        return rows, stream_table(spark, str(tmp_path / name), name, files_per_batch=1)

    return replay_table


def test_files_are_counted_exactly_once_regardless_of_age(
    spark, tmp_path, store, run_with_a_stop
):
    files = {
        "a.txt": "x x y",
        "k=1/b c.txt": "x x y",
        "c.txt": "z",
        "_tmp/d.txt": "no",
        "_k=1/e.txt": "no",
    }
    folder = write_files(tmp_path / "in", files)

    def start_query():
        return counts.count_file_words(
            stream_lines(spark, folder, files_per_batch=1), store
        )

    run_with_a_stop(start_query)
    assert collect_multiset(store.read("counts")) == Counter(
        [("x", 4, 2), ("y", 2, 2), ("z", 1, 1)]
    )
    write_files(tmp_path / "in", {"ancient.txt": "z"})
    os.utime(tmp_path / "in" / "ancient.txt", (1000, 1000))
    start_query().awaitTermination()
    assert collect_multiset(store.read("counts")) == Counter(
        [("x", 4, 2), ("y", 2, 2), ("z", 2, 2)]
    )


def test_redelivered_lines_are_deduplicated(store, replay, run_with_a_stop):
    rows, stream = replay("text_lines")
    run_with_a_stop(lambda: counts.count_deduplicated_words(stream, store))
    assert dict(store.read("counts").collect()) == count_words(
        {row.line_id: row.line for row in rows}.values()
    )


def test_running_sums_match_batch_aggregation(store, replay, run_with_a_stop):
    rows, stream = replay("word_weights")
    run_with_a_stop(lambda: counts.sum_weights(stream, store))
    expected = Counter()
    for word in {row.word for row in rows}:
        word_rows = [row for row in rows if row.word == word]
        weights = [row.cnt for row in word_rows if row.cnt is not None]
        last_posted_at = max(
            (row.posted_at for row in word_rows if row.posted_at), default=None
        )
        expected[
            word, sum(weights) if weights else None, len(word_rows), last_posted_at
        ] += 1
    assert collect_multiset(store.read("counts")) == expected


def test_hourly_counts_quarantine_late_and_undated_lines(
    store, replay, run_with_a_stop
):
    rows, stream = replay("text_lines")
    run_with_a_stop(lambda: windows.count_hourly_words(stream, store))
    hourly_counts, quarantined = Counter(), Counter()
    for row in rows:
        if row.written_at is None:
            quarantined[*row, "undated"] += 1
        elif row.received_at - row.written_at > 24 * HOUR:
            quarantined[*row, "late"] += 1
        else:
            hourly_counts.update(
                (row.written_at.replace(minute=0), word)
                for word in split_words(row.line)
            )
    assert collect_multiset(store.read("hourly_counts")) == Counter(
        (*key, count) for key, count in hourly_counts.items()
    )
    assert collect_multiset(store.read("set_aside")) == quarantined


def test_late_lines_update_top_words_in_their_windows(store, replay, run_with_a_stop):
    rows, stream = replay("text_lines")
    run_with_a_stop(lambda: windows.track_top_words(stream, store, k=5))
    dated_rows = [row for row in rows if row.written_at]
    time_buckets = {
        row.written_at.replace(hour=row.written_at.hour // 6 * 6, minute=0)
        for row in dated_rows
    }
    expected = Counter()
    for start in {
        bucket - offset * 6 * HOUR for bucket in time_buckets for offset in range(4)
    }:
        window_counts = count_words(
            row.line
            for row in dated_rows
            if start <= row.written_at < start + 24 * HOUR
        )
        top_words = sorted(
            window_counts, key=lambda word: (-window_counts[word], word.encode())
        )[:5]
        expected.update(
            (start, pos, word, window_counts[word])
            for pos, word in enumerate(top_words, 1)
        )
    assert collect_multiset(store.read("top_words")) == expected


def test_stream_static_join_matches_batch_join(
    spark, awkward_dir, store, replay, run_with_a_stop, as_if_large
):
    rows, stream = replay("left_records")
    static_df = read_table(spark, awkward_dir, "right_records").select("k", "rv")
    run_with_a_stop(lambda: joins.join_stream_to_table(stream, static_df, "k", store))
    static_rows = static_df.dropna(subset=["k"]).collect()
    assert collect_multiset(store.read("pairs")) == Counter(
        (*row, rv) for row in rows for k, rv in static_rows if row.k == k
    )


def test_stream_stream_join_keeps_late_matches(
    store, replay, run_with_a_stop, as_if_large
):
    (left_rows, left), (right_rows, right) = replay("left_records"), replay(
        "right_records"
    )
    run_with_a_stop(
        lambda: joins.join_streams(left, right, "k", "left_at", "right_at", HOUR, store)
    )
    expected = Counter(
        (*left_row, *right_row[1:])
        for left_row in left_rows
        for right_row in right_rows
        if None not in (left_row.k, left_row.left_at, right_row.right_at)
        and left_row.k == right_row.k
        and abs(left_row.left_at - right_row.right_at) <= HOUR
    )
    assert collect_multiset(store.read("pairs")) == expected


def test_batch_with_late_row_reads_only_matching_time_partitions(
    spark, tmp_path, store
):
    times = [datetime(2025, 1, 1, 3) + 6 * HOUR * bucket for bucket in range(17)]
    write_table(
        tmp_path / "right_records/0.parquet",
        "right_records",
        [(1, "r", 0, time, None) for time in times],
    )
    write_table(
        tmp_path / "left_records/0.parquet",
        "left_records",
        [(1, "l", 0, time) for time in times[::16]],
    )
    left, right = (
        stream_table(spark, str(tmp_path / name), name)
        for name in ("left_records", "right_records")
    )
    scanned_files = []
    read_partitions = Commit.read_partitions

    def read_and_record_files(*args):
        history = read_partitions(*args)
        scanned_files.extend(history.inputFiles())
        return history

    with mock.patch.object(Commit, "read_partitions", read_and_record_files):
        joins.join_streams(
            left, right, "k", "left_at", "right_at", HOUR, store
        ).awaitTermination()
    assert (
        len(scanned_files),
        len(store.read("right").inputFiles()),
        store.read("pairs").count(),
    ) == (2, 17, 2)


def test_query_fails_on_existing_store_with_missing_checkpoint(spark, tmp_path, store):
    store.apply("stream-5", lambda commit: None)
    lines = stream_lines(spark, write_files(tmp_path / "in", {"a.txt": "x"}))
    with pytest.raises(Exception, match="the store holds stream-5"):
        counts.count_file_words(lines, store).awaitTermination()
    assert not store.snapshot().has_table("counts")


def test_query_with_trigger_interval_picks_up_new_files(spark, tmp_path, store):
    folder = write_files(tmp_path / "in", {"a.txt": "x"})
    query = counts.count_file_words(
        stream_lines(spark, folder), store, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_files(tmp_path / "in", {".landing": "x"})
        (tmp_path / "in" / ".landing").rename(tmp_path / "in" / "b.txt")
        while store.snapshot().version < 2:
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_multiset(store.read("counts")) == {("x", 2, 2): 1}
