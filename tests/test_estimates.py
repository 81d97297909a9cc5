"""Tests that approximate results stay within their documented error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, floor, lit, when

from tallyweave import merge_counts, word_count
from tallyweave.operators import sketches
from tallyweave.operators.join_estimate import estimate_join_size
from tallyweave.queries import estimates
from tallyweave.sources.tables import read_table
from tests.support import collect_multiset, count_words, split_words, make_lines_df


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_root):
    return (
        str(data_root / "sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )


@pytest.fixture
def texts(spark, data_dir) -> dict[str | None, list[str]]:
    """Return the non-null lines grouped by feed."""
    lines_by_feed = {}
    for feed, line in (
        read_table(spark, data_dir, "text_lines")
        .select("feed", "line")
        .dropna(subset="line")
        .collect()
    ):
        lines_by_feed.setdefault(feed, []).append(line)
    return lines_by_feed


@pytest.fixture
def counts(texts) -> Counter:
    return count_words(line for lines in texts.values() for line in lines)


def test_approx_distinct_words_within_error_bounds(spark, data_dir, texts, counts):
    exact_counts = {
        ("feed", feed): feed_counts
        for feed, lines in texts.items()
        if (feed_counts := count_words(lines))
    }
    exact_counts["all", None] = counts
    rows = estimates.approx_distinct_words(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(exact_counts.keys())
    for grain, feed, tokens, distinct_words in rows:
        assert tokens == exact_counts[grain, feed].total()
        assert distinct_words == pytest.approx(
            len(exact_counts[grain, feed]), rel=0.05, abs=2
        )


def test_approx_frequent_words_within_error_bounds(spark, data_dir, counts):
    rows = estimates.approx_frequent_words(spark, data_dir).collect()
    total = counts.total()
    assert {word for word, count in counts.items() if count >= total / 1000} <= {
        row.word for row in rows
    }
    for word, estimate, tokens in rows:
        assert tokens == total
        assert total / 2000 <= counts[word] <= estimate <= counts[word] + total / 2000


def test_finds_words_at_frequency_threshold_among_many_rare_words(spark):
    row_id = col("id")
    word = when(row_id % 2 == 0, concat(lit("common"), floor(row_id / 1000))).otherwise(
        row_id.cast("string")
    )
    lines = spark.range(500_000, numPartitions=16).select(word.alias("line"))
    exact_counts = dict(word_count(lines).filter("cnt >= 500").collect())
    approx_counts = dict(
        sketches.frequent_words(lines).select("word", "estimate").collect()
    )
    assert len(exact_counts) == 500 and approx_counts == pytest.approx(
        exact_counts, abs=250
    )


def test_approx_word_lookup_within_error_bounds(spark, data_dir, counts):
    rows = estimates.approx_word_lookup(spark, data_dir).collect()
    total = counts.total()
    lookup_words = {
        row.word for row in read_table(spark, data_dir, "lexicon").collect()
    } - {None}
    assert Counter(row.word for row in rows) == Counter(lookup_words)
    assert all(row.tokens == total and row.estimate >= counts[row.word] for row in rows)
    assert (
        sum(row.estimate - counts[row.word] > math.ceil(total / 10_000) for row in rows)
        <= len(rows) / 100
    )


def test_merged_count_min_sketches_match_sketch_of_combined_input(spark):
    first, second, combined = (
        sketches.count_min_sketch(make_lines_df(spark, [text]))
        for text in ("a b", "b c", "a b b c")
    )
    assert collect_multiset(
        merge_counts(first, second, key="cell")
    ) == collect_multiset(combined)


def test_approx_line_length_quantiles_within_error_bounds(spark, data_dir, texts):
    lengths = {
        feed: [len(split_words(line)) for line in lines]
        for feed, lines in texts.items()
    }
    rows = estimates.approx_line_length_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (feed, pct) for feed in texts for pct in (50, 90, 99)
    )
    for feed, pct, line_rows, line_words in rows:
        assert line_rows == len(lengths[feed]) and line_words in lengths[feed]
        assert (
            sum(length < line_words for length in lengths[feed])
            <= (pct + 1) / 100 * line_rows
        )
        assert (
            sum(length <= line_words for length in lengths[feed])
            >= (pct - 1) / 100 * line_rows
        )


def assert_estimate_matches_join(estimate, left, right):
    left_counts, right_counts = (
        Counter(df.select("k").dropna().toArrow()["k"].to_pylist())
        for df in (left, right)
    )
    ((left_rows, right_rows, joined_rows, joined_keys),) = estimate.collect()
    assert (left_rows, right_rows) == (left_counts.total(), right_counts.total())
    assert joined_rows == pytest.approx(
        sum(left_counts[k] * right_counts[k] for k in left_counts),
        rel=0.1,
        abs=(left_rows + right_rows) / 100,
    )
    assert joined_keys == pytest.approx(
        len(left_counts.keys() & right_counts.keys()),
        abs=max(2, len(left_counts | right_counts) / 20),
    )


def test_approx_join_size_within_error_bounds(spark, data_dir):
    left = read_table(spark, data_dir, "left_records")
    right = read_table(spark, data_dir, "right_records")
    assert_estimate_matches_join(
        estimates.approx_join_size(spark, data_dir), left, right
    )


@pytest.mark.parametrize(
    "left_key, right_key",
    [
        ("id", "id + 100000"),
        ("if(id % 3 = 0, 5, id)", "id * 5"),
        ("if(id % 3 = 0, -1, id)", "id"),
        ("if(id % 3 = 0, 5, id)", "if(id % 3 = 0, 5, -id)"),
        ("id % 5000", "id % 20000"),
    ],
    ids=["unique", "hot_meets_one", "hot_unmatched", "hot_on_both", "many_to_many"],
)
def test_estimates_join_size_from_small_sample(spark, left_key, right_key):
    left, right = (
        spark.range(300_000).selectExpr(f"{key} AS k") for key in (left_key, right_key)
    )
    assert_estimate_matches_join(
        estimate_join_size(left, right, "k", sample_rows=3_000), left, right
    )
