"""Test n-gram and co-occurrence counts and how the work is partitioned across tasks."""

from collections import Counter
from unittest import mock

import pytest
from pyspark.sql.functions import concat, greatest, lit

from tallyweave.operators import sequences
from tallyweave.plans import packing
from tallyweave.plans.skew import find_hot_values, with_salt
from tests.support import collect_multiset, final_plan, split_words, make_lines_df

# Synthetic data: null, blank, short and duplicate lines, unusual whitespace, and one very frequent prefix.
EDGE_CASE_LINES = [
    None,
    "",
    " \t",
    "a",
    "a b",
    "a  b\tc\r",
    "a b c d e",
    "a b c d e",
    "a\xa0b a\0 \xe9 a\vb",
    "x x x x",
]
EDGE_CASE_LINES += [f"of the {i % 40}" for i in range(60)]


@pytest.mark.parametrize(
    "sizes, min_count", [((2, 3), 2), ((4, 1, 1), 1), ((3,), 2), ((2,), 60)]
)
def test_ngram_counts_handle_edge_case_lines_and_frequent_prefixes(
    spark, either_size, sizes, min_count
):
    counts = Counter(
        (size, " ".join(words[start : start + size]))
        for words in map(split_words, EDGE_CASE_LINES)
        for size in set(sizes)
        for start in range(len(words) - size + 1)
    )
    expected = Counter(
        (*ngram, count) for ngram, count in counts.items() if count >= min_count
    )
    assert (
        collect_multiset(
            sequences.ngram_counts(
                make_lines_df(spark, EDGE_CASE_LINES), sizes, min_count
            )
        )
        == expected
    )


def test_ngram_counts_skip_map_side_aggregation(spark):
    _, before_shuffle = final_plan(
        sequences.ngram_counts(make_lines_df(spark, EDGE_CASE_LINES))
    ).split("Exchange")
    assert "Aggregate" not in before_shuffle


def test_ngram_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sequences, "_TEXT_BYTES_PER_NGRAM_TASK", 60)

    def get_partition_count(num_lines: int) -> int:
        (path := tmp_path / f"{num_lines}.txt").write_text("a b c\n" * num_lines)
        return sequences.ngram_counts(
            spark.read.text(str(path)).toDF("line")
        ).rdd.getNumPartitions()

    assert (get_partition_count(100), get_partition_count(300)) == (10, 30)


def test_only_hot_key_rows_are_salted(spark, as_if_large):
    df = spark.range(200)
    key = greatest("id", lit(99))
    salts = dict(with_salt(df, key, find_hot_values(df, key)).collect())
    assert {row_id for row_id, salt in salts.items() if salt is None} == set(
        range(100, 200)
    )
    assert max(Counter(salts[row_id] for row_id in range(100)).values()) <= 20


@pytest.mark.parametrize("partitions", ["1", "30", "300"])
def test_cooccurrence_counts_handle_edge_case_lines_and_frequent_words(
    spark, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    counts = Counter(
        tuple(sorted([word, context_word], key=str.encode))
        for words in map(split_words, EDGE_CASE_LINES)
        for position, word in enumerate(words)
        for context_word in words[position + 1 : position + 4]
    )
    expected = Counter((*pair, count) for pair, count in counts.items() if count >= 2)
    assert (
        collect_multiset(
            sequences.cooccurrence_counts(make_lines_df(spark, EDGE_CASE_LINES))
        )
        == expected
    )


def test_pairs_with_frequent_word_are_spread_over_subset_of_partitions(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "36"})
    lines = spark.range(1_000).select(concat(lit("common word"), "id").alias("line"))
    with mock.patch.object(packing, "parcels", wraps=packing.parcels) as packing_spy:
        assert sequences.cooccurrence_counts(lines, min_count=1).count() == 1_000
    pairs, partition_key, _ = packing_spy.call_args.args
    assert 6 <= pairs.select(partition_key).distinct().count() <= 8
