"""Test text report edge cases that the small sample tables don't cover."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat, concat_ws, lit

from tallyweave import word_count
from tallyweave.jobs.index import build_index
from tallyweave.operators.corpus import trending_words
from tallyweave.operators.keywords import distinctive_words
from tallyweave.operators.phrases import find_candidate_matches, phrase_counts
from tallyweave.operators.sequences import cooccurrence_counts, ngram_counts
from tallyweave.operators.similarity import vocabulary_similarity
from tallyweave.operators.vocabulary import zipf_fit
from tallyweave.operators.word_lists import normalized_counts
from tallyweave.queries.vocabulary import FEED_SIMILARITY_SQL
from tallyweave.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    final_plan,
    make_lines_df,
)

FEED_COUNTS_SCHEMA = "feed string, word string, cnt long"


def test_normalization_merges_spelling_variants_and_applies_to_stop_words(spark):
    composed = "caf\N{LATIN SMALL LETTER E WITH ACUTE}"
    decomposed = "CAFE\N{COMBINING ACUTE ACCENT}"
    text = f"{composed} \xab{decomposed}\xbb! it's (IT'S) ... $5 The the, a\N{LINE SEPARATOR}b."
    stop_words = spark.createDataFrame(
        [("THE.",), ("THE.",), (None,), (" $5",)], "word string"
    )
    assert collect_multiset(
        normalized_counts(
            word_count(make_lines_df(spark, [text, composed])), stop_words
        )
    ) == Counter(
        [(composed, 3, 2), ("it's", 2, 2), ("$5", 1, 1), ("a\N{LINE SEPARATOR}b", 1, 1)]
    )


def test_fractions_are_ranked_exactly_beyond_double_precision(spark):
    large_count = 10**17
    rows = [
        ("f", "a", large_count),
        ("g", "a", large_count),
        ("f", "b", large_count + 1),
        ("g", "b", large_count + 1),
    ]
    ranked = distinctive_words(spark.createDataFrame(rows, FEED_COUNTS_SCHEMA), "feed")
    assert dict(ranked.filter("feed = 'f'").select("pos", "word").collect()) == {
        1: "b",
        2: "a",
    }


def test_growth_threshold_is_exact_for_large_counts(spark):
    large_count = 10**17
    day1 = date(2025, 1, 1)
    day2 = date(2025, 1, 2)
    rows = [
        (day1, "at", large_count - 1),
        (day1, "below", large_count - 1),
        (day1, "rest", 4 * large_count + 1),
    ]
    rows += [(day2, "at", 3 * large_count), (day2, "below", 3 * large_count - 1)]
    trends = trending_words(
        spark.createDataFrame(rows, "written_on date, word string, cnt long")
    )
    assert [(row.word, row.growth) for row in trends.collect()] == [
        ("at", pytest.approx(3))
    ]


def test_zipf_fit_handles_many_tied_counts(spark):
    counts = [900, 40, 40, *[2] * 10_001, *[1] * 25_000]
    rows = [("long", str(i), count) for i, count in enumerate(counts)]
    rows += [(None, word, 7) for word in "abc"] + [("lone", "a", 3)]
    fits = {
        feed: fit
        for feed, *fit in zipf_fit(
            spark.createDataFrame(rows, FEED_COUNTS_SCHEMA), ["feed"]
        ).collect()
    }
    coefficients = np.polyfit(np.log(np.arange(1, len(counts) + 1)), np.log(counts), 1)
    assert fits == {
        "long": pytest.approx([len(counts), *coefficients]),
        None: [3, 0.0, pytest.approx(math.log(7))],
    }


@pytest.mark.parametrize("groups_per_block", [1, 7])
def test_similarity_is_independent_of_block_size(spark, data_root, groups_per_block):
    data_dir = str(data_root / "sf0.001")
    counts = word_count(read_table(spark, data_dir, "text_lines"), by=["feed"])
    assert_matches_sql(
        vocabulary_similarity(counts, "feed", groups_per_block),
        FEED_SIMILARITY_SQL,
        data_dir,
    )


def test_ngrams_and_cooccurrences_do_not_truncate_long_lines(spark):
    lines = make_lines_df(spark, ["a b " * 50_000 + "end"])
    assert dict(
        ngram_counts(lines, [1, 4], min_count=1).select("ngram", "cnt").collect()
    ) == {
        "a": 50_000,
        "b": 50_000,
        "end": 1,
        "a b a b": 49_999,
        "b a b a": 49_998,
        "b a b end": 1,
    }
    assert collect_multiset(cooccurrence_counts(lines, 1, min_count=1)) == Counter(
        [("a", "b", 99_999), ("b", "end", 1)]
    )


def test_phrase_candidates_are_filtered_before_shuffle(spark, as_if_large):
    lines = spark.range(300).selectExpr(
        "id AS line_id", "array_join(sequence(id, id + 99), ' ') AS line"
    )
    unmatched_phrases = spark.range(5_000).selectExpr(
        "concat(id, repeat(' x', int(id % 25) + 1)) AS wording"
    )
    candidates = find_candidate_matches(
        lines, unmatched_phrases.union(spark.createDataFrame([("4 5 6",)]))
    )
    assert 5 <= candidates.count() < 10
    assert (
        "Exchange"
        not in final_plan(candidates).split("Range (0, 300")[0].split("Subquery")[0]
    )


def test_phrase_matches_can_overlap_but_respect_word_and_line_boundaries(
    spark, either_size
):
    rows = [
        (5, "a a\ta"),
        (5, "a a\ta"),
        (2, "aa a"),
        (3, "a"),
        (9, "x " * 20_000 + "a  a"),
    ]
    lines = spark.createDataFrame(rows, "line_id long, line string")
    phrases = spark.createDataFrame(
        list(enumerate(["a a", "a a a a", "a.", None])), "phrase_id long, phrase string"
    )
    assert collect_multiset(phrase_counts(lines, phrases)) == Counter(
        [(0, 5, 3, 5), *((n, 0, 0, None) for n in (1, 2, 3))]
    )


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_index_is_written_in_full_blocks_sorted_by_word(
    spark, tmp_path, either_size, configure, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    text = concat_ws(" ", lit("common common"), concat(lit("w"), col("id") % 40))
    lines = spark.range(250).select(
        (col("id") * 3).alias("article_id"), text.alias("line")
    )
    build_index(lines, str(tmp_path / "index"), block_size=100)
    rows = [
        row
        for file in sorted((tmp_path / "index").glob("part-*"))
        for row in pq.read_table(file).to_pylist()
    ]
    keys = [(row["word"], row["block_no"]) for row in rows]
    assert keys == sorted(keys) and len(keys) == 43
    ids = list(range(0, 750, 3))
    assert [row["article_ids"] for row in rows[:3]] == [
        ids[:100],
        ids[100:200],
        ids[200:],
    ]
    assert rows[2]["cnts"] == [2] * 50
