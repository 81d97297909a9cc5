"""Tests for source mixing. All documents are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tallyweave.llm.mixing import mix, plan_mix
from tests.llm import brute_force
from tests.llm.corpus import documents
from tests.support import collect_multiset


@pytest.fixture(scope="module")
def rows():
    """Return rows covering skewed, null and zero-word sources, and names whose UTF-16 and code point orders differ."""
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["B", "a", "", "null", "～", "😀", None]
    random_rows = [
        (doc_id, "w\v" * rng.randint(1, 60), "en", rng.choice(sources))
        for doc_id in range(1_500)
    ]
    edge_case_rows = [
        (None, "no id", None, "a"),
        (-1, None, None, "blank"),
        (-2, " ", None, "blank"),
    ]
    return [
        *random_rows,
        *random_rows[:3],
        *edge_case_rows,
        (-3, "w " * 3_000, None, "B"),
    ]


@pytest.fixture(scope="module")
def plan(spark, rows):
    return plan_mix(documents(spark, rows), [5, 2, 1], budget=1.5)


def group_by_source(plan) -> dict:
    grouped = defaultdict(list)
    for row in plan.collect():
        grouped[row.source].append(row)
    return grouped


def test_each_source_is_within_half_a_document_of_its_target(rows, plan):
    assert collect_multiset(plan.select("doc_id", "size")) == Counter(
        (row[0], len(brute_force.words_of(row[1]))) for row in rows
    )
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in group_by_source(plan).items()
    }
    targets = brute_force.source_targets(sizes)
    for source, source_rows in group_by_source(plan).items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken == row.copies * row.size and abs(row.copies - row.rate) < 1
            for row in source_rows
        )


def test_sampling_rates_meet_targets_with_one_exponential_tilt_per_source(plan):
    for source_rows in group_by_source(plan).values():
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=2e-4
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if 1e-200 < row.rate < 2
        ]
        assert max(row.rate for row in source_rows) <= 2 and tilts == pytest.approx(
            tilts[:1] * len(tilts)
        )


def test_plan_is_independent_of_partitioning(spark, rows, plan, as_if_large):
    repartitioned_plan = plan_mix(
        documents(spark, rows[::-1]).repartition(5), [5, 2, 1], budget=1.5
    )
    assert collect_multiset(
        repartitioned_plan.select("doc_id", "taken")
    ) == collect_multiset(plan.select("doc_id", "taken"))


def test_mix_upsamples_full_rows_from_specified_sources(spark):
    upsampled_rows = [(1, "a b", None, "x"), (None, "c d", None, None)]
    docs = documents(
        spark,
        [
            *upsampled_rows,
            upsampled_rows[0],
            (2, "e", None, "unnamed"),
            (3, None, None, "x"),
        ],
    )
    mixed_df = mix(docs, {"x": 1, None: 1}, budget=9)
    assert mixed_df.columns == docs.columns
    assert collect_multiset(mixed_df.drop("copy_no")) == collect_multiset(
        documents(spark, [*upsampled_rows, upsampled_rows[0]] * 2).drop("copy_no")
    )
    assert collect_multiset(mixed_df.select("copy_no")) == {
        (1,): 2,
        (2,): 2,
        (3,): 1,
        (4,): 1,
    }


def test_empty_input_returns_empty_mix(spark):
    assert mix(documents(spark, []), [1]).isEmpty()


@pytest.mark.parametrize("weights", [[], {"a": -1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        plan_mix(documents(spark, []), weights)
