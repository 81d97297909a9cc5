import csv
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, greatest, lit, nullif

from tallyweave import inner_join_files
from tallyweave.jobs.join_files import read_records
from tallyweave.jobs.partition_sweep import sweep_partitions
from tallyweave.operators.bucket_join import join_buckets, summarize_pairs
from tallyweave.queries.joins import presharded_join
from tallyweave.sources.shards import read_buckets, write_buckets
from tests.support import collect_multiset, final_plan, read_part_texts, write_files

# Synthetic malformed lines, mapped to their expected quarantine reasons.
INVALID_LINE_REASONS = {
    "": "missing_field",
    "7": "missing_field",
    "7\ta\tb": "extra_field",
    "7\ta\t": "extra_field",
    "7\ta\r": "line_break",
    "\ta": "key_not_an_integer",
    "-\ta": "key_not_an_integer",
    " 7\ta": "key_not_an_integer",
    "+7\ta": "key_not_an_integer",
    "7.0\ta": "key_not_an_integer",
    "\N{FULLWIDTH DIGIT SEVEN}\ta": "key_not_an_integer",
    f"{2**63}\ta": "key_out_of_range",
}


@pytest.mark.parametrize("num_partitions", [None, 1, 3])
def test_joins_valid_lines_and_quarantines_invalid_lines(
    spark, tmp_path, either_size, num_partitions
):
    left_path = write_files(
        tmp_path / "left",
        {
            "a.tsv": "\n".join(
                ["007\t x ", "7\t", f"{-(2**63)}\tmin", *INVALID_LINE_REASONS]
            )
        },
    )
    right_path = write_files(
        tmp_path / "right",
        {"b.tsv": f'key\tvalue\n7\t\n7\t\n{-(2**63)}\t"\n8\talone\n'},
    )
    inner_join_files(
        spark, left_path, right_path, str(tmp_path / "out"), num_partitions
    )
    lines = "".join(read_part_texts(tmp_path / "out")).splitlines()
    assert Counter(lines) == {"7\t x \t": 2, "7\t\t": 2, f'{-(2**63)}\tmin\t"': 1}
    expected = [
        ("left", "a.tsv", line, reason) for line, reason in INVALID_LINE_REASONS.items()
    ]
    expected.append(("right", "b.tsv", "key\tvalue", "key_not_an_integer"))
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "out" / "_quarantine"))
    ) == Counter(expected)
    assert (tmp_path / "out" / "_SUCCESS").exists()


def test_downstream_filters_do_not_repeat_line_validation(spark, tmp_path):
    records = (
        read_records(spark, write_files(tmp_path, {"a": "1\tx\n"}), "v")
        .filter("k > 0")
        .filter("k < 5")
    )
    assert final_plan(records).count("RLIKE") == 1


def test_file_join_supports_crlf_line_endings(spark, tmp_path):
    input_path = write_files(tmp_path / "in", {"a.tsv": "1\ta\r\n"})
    inner_join_files(
        spark, input_path, input_path, str(tmp_path / "out"), line_sep="\r\n"
    )
    assert "".join(read_part_texts(tmp_path / "out")) == "1\ta\ta\n"


def test_file_join_preserves_non_utf8_payload_bytes(spark, tmp_path):
    input_path = write_files(tmp_path / "in", {"latin1.tsv": b"1\tcaf\xe9\n"})
    inner_join_files(spark, input_path, input_path, str(tmp_path / "out"), 1)
    assert [part.read_bytes() for part in (tmp_path / "out").glob("part-*")] == [
        b"1\tcaf\xe9\tcaf\xe9\n"
    ]


def test_file_join_with_invalid_arguments_writes_no_output(spark, tmp_path):
    input_path = write_files(tmp_path / "in", {"a.tsv": "1\ta\n"})
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        inner_join_files(
            spark, input_path, str(tmp_path / "absent"), str(tmp_path / "out")
        )
    with pytest.raises(FileExistsError):
        inner_join_files(spark, input_path, input_path, input_path)
    with pytest.raises(ValueError, match="at least 1"):
        inner_join_files(spark, input_path, input_path, str(tmp_path / "out"), 0)
    assert sorted(path.name for path in tmp_path.rglob("*")) == ["a.tsv", "in"]


def test_sweep_reports_size_and_elapsed_time_per_run(spark, tmp_path):
    left = spark.createDataFrame(
        [(1, "\xe9"), (1, None), (2, "x"), (None, "x")], "k long, lv string"
    )
    right = spark.createDataFrame([(1, "abc"), (3, "y")], "k long, rv string")
    report = sweep_partitions(left, right, "k", str(tmp_path / "report"), [1, 3])
    assert collect_multiset(
        report.select("num_partitions", "joined_rows", "joined_keys", "payload_bytes")
    ) == {
        (1, 2, 1, 8): 1,
        (3, 2, 1, 8): 1,
    }
    runs = list(csv.DictReader(read_part_texts(tmp_path / "report")[0].splitlines()))
    assert [(run["left_rows"], run["right_rows"]) for run in runs] == [("4", "2")] * 2
    assert all(float(run["elapsed_seconds"]) > 0 for run in runs)


@pytest.mark.parametrize("heap, method", [(2**30, "hash"), (2**10, "merge")])
@pytest.mark.parametrize("smaller", ["Left", "Right"])
def test_sweep_uses_hash_join_only_if_build_side_fits_and_preserves_single_partition(
    spark, tmp_path, configure, monkeypatch, heap, method, smaller
):
    configure({"spark.sql.maxSinglePartitionBytes": "1"})
    inputs = [
        spark.range(100).selectExpr("id AS k", "'ab' AS a"),
        spark.range(900).selectExpr("id % 300 AS k"),
    ]
    plans = []

    def recording_first(df):
        plans.append(final_plan(df))
        return df.head()

    monkeypatch.setattr(type(inputs[0]), "first", recording_first)
    monkeypatch.setattr(
        "tallyweave.jobs.partition_sweep.executor_heap_bytes", lambda _: heap
    )
    (run,) = sweep_partitions(
        *(inputs if smaller == "Left" else inputs[::-1]),
        "k",
        str(tmp_path / "out"),
        [1],
    ).collect()
    assert (run.joined_rows, run.joined_keys, run.payload_bytes, run.join_method) == (
        300,
        100,
        600,
        method,
    )
    join_plan = plans[-1][
        plans[-1].index("ShuffledHashJoin" if method == "hash" else "SortMergeJoin") :
    ]
    assert (
        join_plan.count("Exchange") == join_plan.count("Exchange SinglePartition") == 2
    )
    assert method == "merge" or (
        f"Build{smaller}" in join_plan and "Sort" not in join_plan
    )


def test_bucketed_tables_join_without_shuffle_in_new_session(spark, tmp_path):
    keys = spark.range(400).select(nullif(col("id") % 100, lit(0)).alias("k"))
    paths = [str(tmp_path / name) for name in ("it's left", "right")]
    for path in paths:
        write_buckets(keys, path, "k", 4)
    keys_per_file = [
        pq.read_table(file)["k"].drop_null().to_pylist()
        for file in (tmp_path / "right").glob("part-*")
    ]
    assert len(keys_per_file) == 4 and all(
        values == sorted(values) for values in keys_per_file
    )

    left, right = (read_buckets(spark.newSession(), path) for path in paths)
    assert collect_multiset(left) == collect_multiset(keys)
    summary = join_buckets(left, right, "k").groupBy("k").count()
    assert dict(summary.collect()) == dict.fromkeys(range(1, 100), 16)
    assert "Exchange" not in final_plan(summary)
    assert spark.catalog.listTables() == []


def test_bucketed_join_summary_requires_no_shuffle(spark, data_root):
    assert "Exchange" not in final_plan(
        presharded_join(spark, str(data_root / "sf0.001"))
    )


def test_summarizes_hot_key_with_too_many_pairs_to_materialize(spark, tmp_path):
    size = 400_000
    df = spark.range(size + 1).selectExpr(
        f"id div {size} AS k",
        "id % 2 AS code",
        "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(0, 0, 0, (id div 4) / 8) AS time",
    )
    write_buckets(df, str(tmp_path / "table"), "k", 4)
    left, right = (read_buckets(spark, str(tmp_path / "table")) for _ in range(2))
    summary = summarize_pairs(
        left, right, "k", codes=("code", "code"), times=("time", "time")
    )
    assert collect_multiset(summary) == Counter(
        [(0, size**2, size**2 // 2, size * (size - 4) // 2), (1, 1, 1, 0)]
    )


def test_skewed_bucket_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    df = spark.range(50_000, numPartitions=8).select(
        greatest(col("id") - 49_900, lit(0)).alias("k"), "id"
    )
    write_buckets(df, str(tmp_path / "table"), "k", 2)
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "table").glob("part-*")
        )
        < 20_000
    )
    assert (
        read_buckets(spark, str(tmp_path / "table")).groupBy("k").count().count() == 100
    )
