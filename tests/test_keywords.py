"""Tests for keyword document frequencies: edge-case inputs and the number of source scans."""

from collections import Counter
from unittest import mock

import pytest
from pyspark.sql.functions import col, explode, lit

from tallyweave.operators.keywords import with_document_frequency
from tallyweave.plans import skew
from tests.support import collect_multiset, final_plan

ARTICLE_COUNTS_SCHEMA = "word string, article_id long, cnt long"


def test_document_frequency_handles_null_keys_and_duplicate_rows(spark, either_size):
    long_word = "long" * 99
    rows = [
        ("a", 1, 2),
        ("a", 1, 2),
        ("a", None, 1),
        ("", 2, None),
        (long_word, 2, 1),
        (None, 3, 1),
        (None, None, 1),
    ]
    assert collect_multiset(
        with_document_frequency(spark.createDataFrame(rows, ARTICLE_COUNTS_SCHEMA))
    ) == Counter(
        [
            ("a", 1, 2, 3, 3),
            ("a", 1, 2, 3, 3),
            ("a", None, 1, 3, 3),
            ("", 2, None, 1, 3),
            (long_word, 2, 1, 1, 3),
        ]
    )


@pytest.mark.parametrize("rows", [[], [(None, 1, 1)]])
def test_document_frequency_is_empty_when_input_has_no_words(spark, either_size, rows):
    counts = spark.createDataFrame(rows, ARTICLE_COUNTS_SCHEMA)
    assert with_document_frequency(counts).isEmpty()
    assert with_document_frequency(counts.limit(0)).isEmpty()


def test_scans_counts_three_times_and_broadcasts_frequent_words_once(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(skew, "_HEAD_WORDS", 10)
    rows = [
        (word, article_id, 1)
        for article_id in range(20)
        for word in ("common", f"rare{article_id}")
    ]
    rows_read = spark.sparkContext.accumulator(0)
    source_rdd = spark.sparkContext.parallelize(rows, 2).map(
        lambda row: rows_read.add(1) or row
    )
    plan = final_plan(
        with_document_frequency(
            spark.createDataFrame(source_rdd, ARTICLE_COUNTS_SCHEMA)
        )
    )
    assert rows_read.value == 3 * len(rows)
    assert plan.count("ReusedExchange") == 1


@pytest.mark.parametrize(
    "word, head_words", [("long" * 99, 1000), ("short", 1)], ids=["long", "outnumbered"]
)
def test_hot_word_is_salted_when_not_broadcast(
    spark, as_if_large, monkeypatch, word, head_words
):
    monkeypatch.setattr(skew, "_HEAD_WORDS", head_words)
    counts = spark.range(50).select(
        explode(lit([word, "other"])).alias("word"), col("id").alias("article_id")
    )
    with mock.patch.object(
        skew, "salted_join", wraps=skew.salted_join
    ) as salted_join_spy:
        frequencies = with_document_frequency(counts)
    assert word in salted_join_spy.call_args.args[3]["word"].to_pylist()
    assert collect_multiset(frequencies.drop("article_id")) == {
        (word, 50, 50): 50,
        ("other", 50, 50): 50,
    }
