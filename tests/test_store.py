from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error

from tallyweave.plans.scratch import (
    CHECKPOINT_DIR,
    LoopState,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from tests.support import collect_multiset, stop_at_batch


def numbers(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "n long")


def folders(df):
    return {Path(unquote(urlparse(file).path)).parent for file in df.inputFiles()}


def test_applying_batch_is_idempotent(spark, store):
    assert store.apply("first", lambda commit: commit.append("t", numbers(spark, 1)))
    assert not store.apply(
        "first", lambda commit: commit.append("t", numbers(spark, 1))
    )
    assert collect_multiset(store.read("t")) == {(1,): 1}
    assert store.snapshot().batches == ["first"]


def test_failed_batch_rolls_back_and_leaves_no_files(spark, store):
    def fail_after_first_write(commit):
        commit.replace("t", numbers(spark, 2))
        commit.append(
            "u", numbers(spark, 3).select(raise_error("broken").cast("long").alias("n"))
        )

    store.apply("first", lambda commit: commit.append("t", numbers(spark, 1)))
    with pytest.raises(Exception, match="broken"):
        store.apply("second", fail_after_first_write)
    assert collect_multiset(store.read("t")) == {(1,): 1}
    assert not [path for path in store.snapshot().unused_folders() if "/t/" in path]
    with pytest.raises(LookupError):
        store.read("u")


def test_orphan_files_from_killed_batch_are_ignored_and_listed_as_unused(spark, store):
    with stop_at_batch(0):
        store.apply("first", lambda commit: commit.append("t", numbers(spark, 1)))
    store.apply("first", lambda commit: commit.append("t", numbers(spark, 1)))
    assert collect_multiset(store.read("t")) == {(1,): 1}
    assert len(store.snapshot().unused_folders()) == 1


def test_reads_are_isolated_from_later_commits(spark, store):
    store.apply("first", lambda commit: commit.replace("t", numbers(spark, 1)))
    snapshot_df = store.read("t")
    store.apply("second", lambda commit: commit.replace("t", numbers(spark, 2)))
    assert (collect_multiset(snapshot_df), collect_multiset(store.read("t"))) == (
        {(1,): 1},
        {(2,): 1},
    )


def test_read_requires_only_latest_manifest(spark, store):
    for batch in range(3):
        store.apply(
            str(batch), lambda commit: commit.append("t", numbers(spark, batch))
        )
    Path(urlparse(str(store.root)).path, "_manifests", "0000000001.json").unlink()
    assert collect_multiset(store.read("t")) == {(0,): 1, (1,): 1, (2,): 1}


def test_later_of_two_concurrent_commits_fails(spark, store):
    def write_with_concurrent_commit(commit):
        commit.append("t", numbers(spark, 1))
        store.apply(
            "fast",
            lambda concurrent_commit: concurrent_commit.append("t", numbers(spark, 2)),
        )

    with pytest.raises(FileExistsError):
        store.apply("slow", write_with_concurrent_commit)
    assert collect_multiset(store.read("t")) == {(2,): 1}


def test_batch_cannot_change_table_schema_or_keys(spark, store):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    store.apply("first", lambda commit: commit.upsert("t", df, ["a"]))
    with pytest.raises(ValueError, match="keyed by"):
        store.apply("second", lambda commit: commit.upsert("t", df, ["b"]))
    with pytest.raises(ValueError, match="has the columns"):
        store.apply(
            "second",
            lambda commit: commit.upsert("t", df.withColumn("b", lit("x")), ["a"]),
        )


def test_upserts_merge_correctly_across_compactions(spark, store):
    expected, folder_counts = {}, []
    for batch in range(1, 19):
        rows = [
            (key, batch, batch, None if batch % 5 == 0 else batch)
            for key in (None, f"k{batch % 6}")
        ]
        for key, total, least, last in rows:
            old_total, old_least, _ = expected.get(key, (0, least, None))
            expected[key] = (old_total + total, old_least, last)
        batch_df = spark.createDataFrame(
            rows, "key string, total long, least long, last long"
        ).coalesce(1)
        store.apply(
            str(batch),
            lambda commit: commit.upsert(
                "t", batch_df, ["key"], {"total": "sum", "least": "min"}
            ),
        )
        assert {
            key: tuple(values) for key, *values in store.read("t").collect()
        } == expected
        folder_counts.append(len(folders(store.read("t"))))
    assert folder_counts == [1, 2, 3, 1, 2, 3, 4, 2, 3, 4, 5, 3, 4, 5, 6, 1, 2, 3]


def test_appends_are_compacted_into_few_folders(spark, store):
    for batch in range(50):
        store.apply(
            str(batch),
            lambda commit: commit.append(
                "t", spark.range(batch, batch + 1, numPartitions=1)
            ),
        )
    assert collect_multiset(store.read("t")) == collect_multiset(spark.range(50))
    assert len(store.snapshot().folders("t")) == 8


def test_scratch_tables_are_written_under_session_checkpoint_dir(spark):
    (folder,) = folders(materialize(numbers(spark, 1)))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert folder.is_relative_to(urlparse(checkpoint_dir).path)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_scratch_path(mock_spark, "table")


def test_loop_state_keeps_only_latest_table(spark):
    state = LoopState(numbers(spark, 1))
    (initial_folder,) = folders(state.table)
    state.advance(state.table.withColumn("n", col("n") + 1))
    assert collect_multiset(state.table) == {(2,): 1} and not initial_folder.exists()


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    (unscoped_folder,) = folders(materialize(numbers(spark, 1)))
    with scratch_scope():
        (scoped_folder,) = folders(materialize(numbers(spark, 2)))
    assert unscoped_folder.exists() and not scoped_folder.exists()
