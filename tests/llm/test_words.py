"""Tests for the helpers shared by all operators. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweave.llm.batches import (
    map_sorted_groups,
    pack_rows,
    iter_text_slices,
    unpack_rows,
)
from tallyweave.llm.components import connected_components, local_components
from tallyweave.llm.words import hash_shingles, split_plain_words, split_words
from tests.llm import brute_force

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "\0",
    "\x1c",
    "\xa0",
    "😀",
    "abcdefgh",
    "z" * 60,
    *" \t\n\v\f\r",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=6,
)


def decode_words(words) -> list[str]:
    return [
        words.data[start:end].decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]


@settings(deadline=None)
@given(TEXTS)
def test_words_match_reference_and_map_one_to_one_to_hashes_and_ids(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in brute_force.words_of(text)]
    assert decode_words(words) == decode_words(words.single_spaced()) == expected
    assert words.counts.tolist() == [len(brute_force.words_of(text)) for text in texts]
    for codes in (words.hashes().tolist(), words.numbers().tolist()):
        assert (
            len(set(zip(expected, codes, strict=True)))
            == len(set(expected))
            == len(set(codes))
        )
    assert list(map(len, hash_shingles(words, 5))) == [
        len(brute_force.shingle_set(text)) for text in texts
    ]


def test_plain_words_ignore_case_and_punctuation_in_any_script():
    assert decode_words(split_plain_words(pa.array(["“Éa”—ПРИВЕТ,\xa0x_1!"]))) == [
        "éa",
        "привет",
        "x",
        "1",
    ]


def test_slices_cover_each_text_once_and_end_after_oversized_text():
    texts = pa.array(["aa", None, "b" * 50, "c", ""])
    assert list(iter_text_slices(texts, 10)) == [slice(0, 3), slice(3, 5)]
    assert not list(iter_text_slices(texts[:0]))


def test_unpack_rows_handles_sliced_arrays():
    values, offsets = unpack_rows(
        pack_rows(np.arange(6, dtype=np.int32), np.array([0, 1, 1, 4, 6]))[1:3],
        np.int32,
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3], [0, 0, 3])


def test_groups_are_not_split_at_batch_boundaries(spark, configure):
    def count_by_key(batch):
        return pa.record_batch(
            list(np.unique(batch["key"], return_counts=True)), ["key", "cnt"]
        )

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    keys_df = spark.range(900).selectExpr("floor(sqrt(id)) AS key")
    assert sorted(
        map_sorted_groups(keys_df, "key", count_by_key, "key long, cnt long").collect()
    ) == [(key, 2 * key + 1) for key in range(30)]


def test_connected_components_of_chain_star_and_isolated_edges(spark, as_if_large):
    ids = random.Random(1).sample(range(90), 90)
    edges = [
        *zip(ids[:20], ids[1:21]),
        *((ids[30], neighbor) for neighbor in ids[30:70]),
        (ids[80], ids[81]),
    ] * 2
    expected = brute_force.least_reachable(range(90), edges)
    result_df = connected_components(
        spark.createDataFrame([*edges, (None, 3)], "one long, other long")
    )
    assert sorted(result_df.collect()) == [
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    ]

    adjacency = np.zeros((90, 90), bool)
    adjacency[*np.array(edges).T] = True
    assert local_components(adjacency | adjacency.T).tolist() == list(expected.values())
