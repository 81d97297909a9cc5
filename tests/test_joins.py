from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import partial

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    when,
)

from tallyweave import inner_join, inner_join_partitioned, inner_join_within
from tallyweave.plans.prefilter import prefilter_by_keys
from tallyweave.plans.skew import (
    PAIRS_PER_TASK_SETTING,
    find_hot_keys,
    join_word_totals,
    lookup_join,
    row_salt,
    salted_join,
)
from tallyweave.queries import joins
from tests.support import assert_matches_sql, collect_multiset, final_plan, partitions

ROWS = st.lists(
    st.tuples(st.sampled_from([None, 1, 1, 1, 2, 3]), st.sampled_from([None, "", "a"])),
    max_size=25,
)

parametrize_join_strategies = pytest.mark.parametrize(
    "join",
    [inner_join, partial(inner_join_partitioned, num_partitions=3)],
    ids=["adaptive", "partitioned"],
)


@pytest.fixture
def left(spark):
    return spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, "d"), (None, "e")],
        "k long, lv string",
    )


@pytest.fixture
def right(spark):
    return spark.createDataFrame(
        [(1, "x"), (1, "y"), (2, "z"), (4, "w"), (None, "n")], "k long, rv string"
    )


def create_skewed_df(spark, num_rows, payload_col, payload_expr=None):
    """Create a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("k")
    return spark.range(num_rows, numPartitions=32).select(
        key, (col("id") if payload_expr is None else payload_expr).alias(payload_col)
    )


@parametrize_join_strategies
def test_join_preserves_duplicates_and_drops_null_keys(left, right, join):
    joined_df = join(left, right, "k")
    assert joined_df.columns == ["k", "lv", "rv"]
    assert collect_multiset(joined_df) == {
        (1, "a", "x"): 1,
        (1, "a", "y"): 1,
        (1, "b", "x"): 1,
        (1, "b", "y"): 1,
        (2, "c", "z"): 2,
    }


@parametrize_join_strategies
def test_integer_keys_of_different_widths_match_by_value(spark, join):
    int_df = spark.createDataFrame([(1, 1), (1, None)], "`a.k` long, sub int")
    long_df = spark.createDataFrame(
        [(1, 1), (1, 2**32 + 1), (1, None)], "k long, code long"
    )
    joined_df = join(int_df, long_df, ["a.k", "sub"], right_on=["k", "code"])
    assert joined_df.dtypes == int_df.dtypes + long_df.dtypes
    assert collect_multiset(joined_df) == {(1, 1, 1, 1): 1}


@parametrize_join_strategies
@pytest.mark.parametrize(
    "schema, keys, message",
    [
        ("k long, LV string", {"on": "k"}, "named lv"),
        ("k long, rv string", {"on": "k", "right_on": "k"}, "named k"),
        ("k string, rv string", {"on": "k"}, "can't match"),
        ("k double, rv string", {"on": "k"}, "can't match"),
        ("k long, rv string", {"on": []}, "at least one"),
        ("j long, rv string", {"on": "k", "right_on": ["j", "rv"]}, "same number"),
    ],
)
def test_join_rejects_ambiguous_columns_and_invalid_keys(
    spark, left, join, schema, keys, message
):
    with pytest.raises(ValueError, match=message):
        join(left, spark.createDataFrame([], schema), **keys)


@pytest.mark.parametrize("default_width", ["8", "200"])
@pytest.mark.parametrize("count", [1, 2, 4, 8, 12])
def test_join_uses_requested_partition_count(spark, configure, default_width, count):
    configure({"spark.sql.shuffle.partitions": default_width})
    int_df = spark.range(500).select(col("id").cast("int").alias("k"))
    joined_df = inner_join_partitioned(
        int_df, spark.range(1000).select((col("id") % 500).alias("k")), "k", count
    )
    rows_by_partition = partitions(joined_df)
    assert sorted(rows_by_partition) == list(range(count))
    assert all(
        set(Counter(rows).values()) == {2} for rows in rows_by_partition.values()
    )
    plan = final_plan(joined_df)
    assert plan.count("Exchange") == 2 and plan.index("SortMergeJoin") < plan.index(
        "Exchange"
    )


def test_join_uses_requested_partition_count_for_copartitioned_inputs(spark):
    left, right = (
        spark.range(500)
        .groupBy((col("id") % 100).alias("k"))
        .agg(F.max("id").alias(name))
        for name in "ab"
    )
    assert sorted(partitions(inner_join_partitioned(left, right, "k", 8))) == list(
        range(8)
    )


def test_hot_key_stays_in_one_partition_despite_aqe_skew_handling(
    spark, awkward_dir, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        }
    )
    joined_df = joins.inner_join_partitioned(spark, awkward_dir)
    assert_matches_sql(joined_df.drop("shard"), joins.INNER_JOIN_SQL, awkward_dir)
    shard_assignments = {(row.k, row.shard) for row in joined_df.collect()}
    assert len(shard_assignments) == len(dict(shard_assignments)) and set(
        dict(shard_assignments).values()
    ) <= set(range(12))


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(ROWS, ROWS)
def test_salting_preserves_join_results(spark, as_if_large, left_rows, right_rows):
    left = spark.createDataFrame(left_rows, "k long, lv string")
    right = spark.createDataFrame(right_rows, "k long, rv string")
    expected = Counter(
        (k, lv, rv)
        for k, lv in left_rows
        for j, rv in right_rows
        if k == j and k is not None
    )
    assert collect_multiset(inner_join(left, right, "k")) == expected


@pytest.mark.parametrize(
    "left_rows, right_rows", [(30_000, 3), (3, 30_000), (600, 600)]
)
@pytest.mark.parametrize("copies", [False, True], ids=["distinct", "copies"])
def test_hot_key_output_is_distributed_across_tasks(
    spark, as_if_large, configure, left_rows, right_rows, copies
):
    configure({PAIRS_PER_TASK_SETTING: "100"})
    payload_expr = lit(1) if copies else None
    joined_df = inner_join(
        create_skewed_df(spark, left_rows, "lv", payload_expr),
        create_skewed_df(spark, right_rows, "rv", payload_expr),
        "k",
    )
    hot_key_counts = [
        sum(row[0] == 0 for row in rows) for rows in partitions(joined_df).values()
    ]
    assert sum(hot_key_counts) == left_rows * right_rows // 9
    assert max(hot_key_counts) < sum(hot_key_counts) / 3


def test_sampling_detects_hot_key_without_false_positives(spark):
    hot_keys = find_hot_keys(create_skewed_df(spark, 3_000_000, "lv"), None, ["k"])
    assert hot_keys["k"].to_pylist() == [0]


def test_salted_join_is_complete_when_hot_keys_exceed_limit(spark, as_if_large):
    left, right = (
        spark.range(100).select((col("id") % 5).alias("k"), col("id").alias(name))
        for name in "ab"
    )
    assert collect_multiset(
        salted_join(left, right, ["k"], find_hot_keys(left, right, ["k"], 2))
    ) == collect_multiset(left.join(right, "k"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "first_key", [0, 1], ids=["hot_key_matched", "hot_key_unmatched"]
)
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, how, first_key):
    facts = create_skewed_df(spark, 300, "lv")
    lookup = spark.range(first_key, 100).select(
        col("id").alias("k"), col("id").alias("rv")
    )
    assert collect_multiset(lookup_join(facts, lookup, ["k"], how)) == collect_multiset(
        facts.join(lookup, "k", how)
    )


def test_salts_are_independent_of_row_order(spark):
    df = create_skewed_df(spark, 300, "lv")
    reordered_df = df.sortWithinPartitions(desc("lv"))
    assert collect_multiset(df.withColumn("salt", row_salt(df))) == collect_multiset(
        reordered_df.withColumn("salt", row_salt(df))
    )


def test_frequent_rare_and_long_words_join_to_totals_exactly_once(spark, as_if_large):
    totals = spark.createDataFrame(
        [("head", 10**9), ("tail", 1), ("long" * 99, 10**9)], "word string, n long"
    )
    facts = totals.select("word", explode(lit([1, 2])))
    assert collect_multiset(
        join_word_totals(facts, totals, "word", "n")
    ) == collect_multiset(facts.join(totals, "word"))


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, as_if_large):
    batch = spark.range(1_000_000).select(col("id").cast("int"))
    filtered_df = prefilter_by_keys(spark.range(3_000_000), batch, ["id"])
    matched_count, total_count = filtered_df.agg(
        count_if(col("id") < 1_000_000), F.count("*")
    ).first()
    assert matched_count == 1_000_000 and total_count < 1_020_000


def test_join_supports_unhashable_payload_columns(spark, as_if_large):
    left = create_skewed_df(spark, 90, "lv", create_map(lit("id"), array("id")))
    assert len(inner_join(left, create_skewed_df(spark, 3, "rv"), "k").collect()) == 32


@pytest.mark.parametrize("kind, zone", [("timestamp_ntz", None), ("timestamp", UTC)])
@pytest.mark.parametrize(
    "tolerance", [timedelta(0), timedelta(milliseconds=300), timedelta(hours=1)]
)
def test_time_range_join_tolerance_is_inclusive(spark, kind, zone, tolerance):
    microsecond = timedelta(microseconds=1)
    base_timestamps = [
        datetime(1970, 1, 1, tzinfo=zone),
        datetime(2025, 3, 9, 2, tzinfo=zone),
    ]
    offsets = [
        step * tolerance + delta * microsecond
        for step in (-1, 0, 2)
        for delta in (-1, 0, 1)
    ]
    timestamps = [base_ts + offset for base_ts in base_timestamps for offset in offsets]
    rows = [(1, row_id, ts) for row_id, ts in enumerate([*timestamps, None])]
    left = spark.createDataFrame(rows, f"k long, l int, left_at {kind}")
    right = spark.createDataFrame(rows, f"k long, r int, right_at {kind}")
    expected = Counter(
        (i, j)
        for i, left_ts in enumerate(timestamps)
        for j, right_ts in enumerate(timestamps)
        if abs(left_ts - right_ts) <= tolerance
    )
    assert (
        collect_multiset(
            inner_join_within(
                left, right, "k", "left_at", "right_at", tolerance
            ).select("l", "r")
        )
        == expected
    )
