"""Tests for MinHash near-duplicate detection. All documents are synthetic."""

import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tallyweave.llm.minhash import (
    MinHashConfig,
    _build_hub_tiles,
    _rare_shingle_buckets,
    _build_remaining_tiles,
    drop_near_duplicates,
    near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpus import documents, replace_words_at, generate_text
from tests.support import collect_multiset

REPORT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def test_groups_match_brute_force_when_buckets_span_many_tiles(spark, as_if_large):
    rng = random.Random(0)
    shared_prefix = generate_text(1, 70)
    boundary_words = generate_text(2, 44).split()
    texts = [
        *[generate_text(3, 30)] * 20,
        *(
            replace_words_at(
                generate_text(4, 80), rng.sample(range(80), rng.randint(0, 3))
            )
            for _ in range(60)
        ),
        *(
            replace_words_at(generate_text(5, 100), range(0, 10 * step, 5))
            for step in range(10)
        ),
        *(f"{shared_prefix} {generate_text(100 + i, 8 + i)}" for i in range(30)),
        *(
            " ".join(boundary_words[start:end])
            for start, end in [(0, 44), (0, 34), (11, 44)]
        ),
        *[
            None,
            None,
            "",
            " \v ",
            "One two",
            "one\vTWO",
            "one two x",
            "É",
            "é",
            "a a a a a",
            "a a a a a a a",
        ],
        generate_text(6, 200_000),
        replace_words_at(generate_text(6, 200_000), range(190_000, 200_000)),
    ]
    texts_by_id = dict(
        zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    result_df = near_duplicates(
        documents(spark, texts_by_id.items()), MinHashConfig(block_rows=4)
    )
    assert sorted(result_df.select(REPORT_COLUMNS).collect()) == sorted(
        brute_force.near_duplicates(texts_by_id)
    )


def test_splitting_oversized_buckets_preserves_all_edges(spark):
    rng = random.Random(1)
    shared_prefix = generate_text(1, 90).split()
    suffixes = [generate_text(seed, 60).split() for seed in range(10, 160)]
    word_lists = [
        shared_prefix[rng.randrange(12) :] + rng.choice(suffixes)[: rng.randint(10, 60)]
        for _ in range(400)
    ]
    texts_by_id = dict(enumerate(map(" ".join, word_lists)))
    with mock.patch(
        "tallyweave.llm.minhash._rare_shingle_buckets", wraps=_rare_shingle_buckets
    ) as split_spy:
        result_df = near_duplicates(
            documents(spark, texts_by_id.items()), MinHashConfig(block_rows=2)
        )
    assert split_spy.called and sorted(
        result_df.select(REPORT_COLUMNS).collect()
    ) == sorted(brute_force.near_duplicates(texts_by_id))


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(1, 50)
    expected_rows = [
        (1, text),
        (3, generate_text(2, 60)),
        (4, None),
        (5, None),
        (None, text),
        (None, text),
    ]
    docs = documents(
        spark,
        [
            *expected_rows,
            (1, text),
            (2, replace_words_at(text, [0])),
            (3, "a shorter text under a shared id"),
        ],
    )
    assert collect_multiset(drop_near_duplicates(docs)) == collect_multiset(
        documents(spark, expected_rows)
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates(documents(spark, [])).select(REPORT_COLUMNS).isEmpty()


def test_tile_rows_scale_linearly_for_large_single_component_bucket(spark):
    config = MinHashConfig(block_rows=100)
    members_df = spark.range(5_000).selectExpr(
        "0L AS leader", "id AS doc_id", "9 AS meetings", "1 AS bands"
    )
    components_df = spark.range(1, 4_999).selectExpr("id AS node", "0L AS component")
    for tiles_df in (
        _build_hub_tiles(members_df, config),
        _build_remaining_tiles(members_df, components_df, None, config),
    ):
        tile_sizes = dict(tiles_df.groupBy("tile").count().collect()).values()
        assert sum(tile_sizes) < 5_100 and max(tile_sizes) < 200


def test_boilerplate_bucket_is_pruned_to_true_duplicates(spark):
    texts = [
        f"{generate_text(0, 100)} {' '.join(f'{doc_id}x{i}' for i in range(20 + doc_id % 50))}"
        for doc_id in range(5_000)
    ]
    texts.append(replace_words_at(texts[7], [126]))
    rows = [
        (doc_id, len(brute_force.shingle_set(text)), text)
        for doc_id, text in enumerate(texts)
    ]
    candidates_df = spark.createDataFrame(
        rows, "doc_id long, n_shingles long, text string"
    )
    members_df = candidates_df.selectExpr("0L AS leader", "doc_id")
    tiles_df = _build_remaining_tiles(
        members_df,
        spark.createDataFrame([], "node long, component long"),
        candidates_df,
        MinHashConfig(),
    )
    assert {row.doc_id for row in tiles_df.collect()} == {7, 5_000}


def test_signature_agreement_approximates_jaccard_similarity():
    pairs = [
        (generate_text(seed, 404), " ".join(generate_text(seed, 404).split()[:304]))
        for seed in range(200)
    ]
    left_signatures, right_signatures = (
        MinHashConfig().signatures(MinHashConfig().sets(pa.array(texts)))
        for texts in zip(*pairs, strict=True)
    )
    agreement = (left_signatures == right_signatures).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.01)
    assert agreement.std() == pytest.approx(np.sqrt(0.75 * 0.25 / 200), rel=0.2)


@pytest.mark.parametrize(
    "setting", [{"threshold": 0}, {"threshold": 1.1}, {"bands": 0}]
)
def test_rejects_invalid_config(setting):
    with pytest.raises(ValueError):
        MinHashConfig(**setting)
