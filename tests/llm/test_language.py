"""Tests for language identification, using synthetic languages."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyweave.llm.language import (
    _count_ngrams,
    _build_letter_table,
    identify_languages,
    train_language_profiles,
)
from tests.llm.corpus import documents, generate_words

SYLLABLES = {
    "aa": "ta ri mo ka ne".split(),
    "bb": "ta ri sch ung ne".split(),
    "cc": "жу ка ми ло да".split(),
}


def generate_language_text(language: str, seed: int, num_words: int = 40) -> str:
    return " ".join(generate_words(random.Random(seed), num_words, SYLLABLES[language]))


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (seed, generate_language_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(20)
    ]
    return documents(
        spark,
        [
            *rows,
            rows[0],
            (None, None, "no text"),
            (1, "12 !", "no letters"),
            (2, "zzz", None),
        ],
    )


@pytest.fixture(scope="module")
def profiles(training):
    return train_language_profiles(training)


def test_counts_ngrams_of_padded_lowercase_words():
    text = "Ab, ab\0ÄBC-d 12 a 語語語語語"
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    expected = Counter(
        word[i : i + n]
        for word in padded
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    )
    del expected[" "]
    assert sorted(_count_ngrams(text, _build_letter_table(), 4)[1]) == sorted(
        expected.values()
    )


def test_distance_sums_ngram_rank_differences(spark):
    profiles = train_language_profiles(
        documents(spark, [(1, "aaabbc", "x"), (2, "cccddb", "y")]),
        size=3,
        longest_gram=1,
    )
    assert profiles.distances(np.array([ord("c"), ord("b"), ord("a")])).tolist() == [
        2 + 0 + 2,
        0 + 1 + 3,
    ]
    rows = identify_languages(
        documents(spark, [(1, "bbbaac"), (2, "cccbba"), (3, "z")]), profiles
    ).collect()
    assert rows == [
        (1, "x", pytest.approx(1 - (1 + 1 + 0) / (2 + 3 + 2))),
        (2, "x", 0),
        (3, "x", 0),
    ]


def test_classifies_unseen_documents_using_full_text(spark, profiles):
    expected = dict(enumerate([*SYLLABLES] * 30))
    rows = [
        (doc_id, generate_language_text(language, 100 + doc_id).upper(), "misleading")
        for doc_id, language in expected.items()
    ]
    rows.append(
        (
            -1,
            generate_language_text("aa", 0, 20_000)
            + " "
            + generate_language_text("cc", 0, 200_000),
        )
    )
    predictions = identify_languages(documents(spark, rows), profiles).collect()
    assert {row.doc_id: row.lang_pred for row in predictions} == expected | {-1: "cc"}
    assert all(0 < row.score <= 1 for row in predictions)


def test_profiles_are_independent_of_partitioning(training, profiles, as_if_large):
    retrained = train_language_profiles(training.repartition(7))
    assert retrained.languages == profiles.languages == list(SYLLABLES)
    assert np.array_equal(retrained.grams, profiles.grams) and np.array_equal(
        retrained.ranks, profiles.ranks
    )


def test_texts_without_letters_are_undetermined(spark, profiles):
    rows = [(None, None), (1, ""), (1, ""), (2, "12 ½ _ 😀")]
    assert identify_languages(documents(spark, rows), profiles).collect() == [
        (row[0], "und", 0) for row in rows
    ]


def test_empty_tables(spark, profiles):
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, profiles).isEmpty()
    assert identify_languages(
        documents(spark, [(1, "text")]), train_language_profiles(empty_df)
    ).collect() == [(1, "und", 0)]
