"""Tests for exact substring deduplication. All documents are synthetic."""

import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from tallyweave.llm import substrings
from tallyweave.llm.rows import build_row_key
from tallyweave.llm.substrings import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    passages = [
        generate_text(1, 34),
        generate_text(2, 35),
        generate_text(3, 90),
        generate_text(3, 90).replace(" ", "\v\r\n"),
        generate_text(3, 90).upper(),
    ]
    texts = [
        f"{generate_text(100 + doc_id, doc_id % 50)} {rng.choice(passages)} {generate_text(900 + doc_id, 40)}"
        for doc_id in range(150)
    ]
    texts += [
        None,
        "",
        "short",
        "short",
        "echo " * 35,
        "ho " * 36,
        f"{generate_text(4, 40)} between {generate_text(4, 40)}",
    ]
    texts += [
        f"{generate_text(5, 200_000)} {generate_text(6, 50)}",
        generate_text(6, 50),
    ]
    return [
        *enumerate(texts),
        (None, generate_text(2, 60)),
        (None, generate_text(7, 60)),
        (3, generate_text(8, 60)),
        *[(-1, generate_text(9, 60))] * 2,
    ]


@pytest.mark.parametrize("window_words, hot_strings", [(35, 1_000), (35, 3), (1, 50)])
def test_removed_words_match_brute_force(
    spark, rows, as_if_large, window_words, hot_strings
):
    expected = Counter()
    repeated_positions = brute_force.repeated_word_positions(
        [text for _, text in rows], window_words
    )
    for (doc_id, text), removed_positions in zip(rows, repeated_positions, strict=True):
        words = brute_force.words_of(text)
        remaining_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected[
            doc_id,
            len(words),
            len(removed_positions),
            frozenset(removed_positions),
            remaining_words,
        ] += 1
    actual = Counter()
    for row in remove_repeated_passages(
        documents(spark, rows), window_words, hot_strings
    ).collect():
        removed_positions = frozenset(
            position for span in row.removed for position in range(*span)
        )
        actual[*row[:3], removed_positions, tuple(brute_force.words_of(row.text))] += 1
    assert actual == expected


def test_preserves_whitespace_around_remaining_words(spark):
    docs = documents(spark, [(1, " é\n\na b c\tz \n"), (2, "a  b c"), (3, None)])
    cleaned_df = remove_repeated_passages(docs, window_words=3)
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        1: " é\n\nz \n",
        2: "",
        3: None,
    }


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark):
    texts = [
        f"{generate_text(seed, 40)} {generate_text(1, 60)} {generate_text(10**6 + seed, 40)}"
        for seed in range(2, 2_000)
    ]
    docs = documents(spark, enumerate(texts))
    keyed_df = docs.select(build_row_key(docs).alias("row"), "text")
    shuffle_plan = substrings._plan_shuffle(
        keyed_df, substrings._ShufflePlan(35), hot_strings=50
    )
    shuffle_batches = substrings._build_shuffle_records(
        keyed_df.toArrow().to_batches(), shuffle_plan
    )
    assert (
        max(
            Counter(
                bucket
                for batch in shuffle_batches
                for bucket in batch["bucket"].to_pylist()
            ).values()
        )
        < 100
    )


def test_distinguishes_windows_despite_hash_collisions():
    with mock.patch.object(
        substrings, "run_hashes", lambda hashes, starts, width: np.zeros(len(starts))
    ):
        assert substrings._find_repeated_windows(
            np.array([1, 0, 2, 1, 0, 0], np.int32), np.arange(5), 2
        ).tolist() == [0, 3]


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
