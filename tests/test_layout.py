from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, lit, when

from tallyweave import partition_by_key, sort_by_key
from tallyweave.plans.ranking import top_per_group, with_running_total
from tallyweave.queries import counting
from tallyweave.sources.tables import read_table
from tests.support import collect_multiset, final_plan, partitions


def nulls_first(value):
    return (value is not None, value.encode() if isinstance(value, str) else value or 0)


def test_sort_assigns_consecutive_positions_in_byte_order(
    spark, awkward_dir, either_size
):
    rows = sorted(
        counting.sort_by_key(spark, awkward_dir).collect(), key=lambda row: row.pos
    )
    assert [row.pos for row in rows] == list(range(1, len(rows) + 1))
    assert [row.word for row in rows] == sorted(
        (row.word for row in rows), key=nulls_first
    )
    assert Counter(row[1:] for row in rows) == collect_multiset(
        read_table(spark, awkward_dir, "word_weights").select("word", "cnt")
    )


def test_sort_distributes_duplicate_rows_across_tasks(spark, as_if_large):
    word = when(col("id") % 2 == 0, "hot").otherwise(col("id").cast("string"))
    rows_by_partition = partitions(
        sort_by_key(spark.range(8000, numPartitions=32).select(word.alias("word")))
    )
    output_rows = [
        row
        for partition_id in sorted(rows_by_partition)
        for row in rows_by_partition[partition_id]
    ]
    assert output_rows == sorted(output_rows) and len(output_rows) == 8000
    assert max(map(len, rows_by_partition.values())) < 2000


def test_stored_shards_are_sorted_and_have_disjoint_keys(spark, awkward_dir):
    rows = sorted(
        counting.partition_by_key(spark, awkward_dir).collect(), key=lambda row: row.pos
    )
    assert Counter(row[:2] for row in rows) == collect_multiset(
        read_table(spark, awkward_dir, "left_records").select("k", "lv")
    )
    assert len({(row.k, row.shard) for row in rows}) == len({row.k for row in rows})
    assert {row.shard for row in rows} <= set(range(8))
    for shard in range(8):
        shard_rows = [row for row in rows if row.shard == shard]
        assert [row.pos for row in shard_rows] == list(range(1, len(shard_rows) + 1))
        assert [row.k for row in shard_rows] == sorted(
            (row.k for row in shard_rows), key=nulls_first
        )


def test_shard_assignment_is_independent_of_other_rows(spark):
    small_shards, large_shards = (
        partitions(partition_by_key(spark.range(size), 5, "id")) for size in (20, 1000)
    )
    assert len(large_shards) == 5
    assert all(
        set(rows) <= set(large_shards[shard]) for shard, rows in small_shards.items()
    )


@pytest.mark.parametrize("count", [0, -1, 2.5, True])
def test_shard_count_must_be_positive_integer(spark, count):
    with pytest.raises(ValueError, match="at least 1"):
        partition_by_key(spark.range(1), count, "id")


@pytest.mark.parametrize("query", [counting.sort_by_key, counting.partition_by_key])
def test_layout_queries_return_no_rows_for_empty_table(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_running_totals_accumulate_across_range_buckets(spark, either_size):
    ids = [-(2**63), *range(-50, 50), *range(2**63 - 20, 2**63)]
    groups = {"all": ids, "some": ids[::7], "one": [3]}
    df = spark.createDataFrame(
        [(name, n) for name, values in groups.items() for n in values],
        "g string, n long",
    )
    expected = Counter(
        (name, n, pos)
        for name, values in groups.items()
        for pos, n in enumerate(values, 1)
    )
    running_totals = with_running_total(
        df.withColumn("one", lit(1)), "g", "n", "one", "pos"
    )
    assert collect_multiset(running_totals.drop("one")) == expected


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(1000).withColumn("g", col("id") % 2), ["g"], [desc("id")], 2
    )
    assert collect_multiset(top_df) == Counter(
        [(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)]
    )
    assert "WindowGroupLimit" in final_plan(top_df).split("Exchange")[1]
