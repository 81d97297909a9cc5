import random
from collections import Counter

import pytest

from tallyweave.operators.versions import join_as_of, version_history
from tests.support import collect_multiset


def test_version_history_builds_validity_intervals(spark):
    rows = [
        (1, 5, "a"),
        (1, 5, "b"),
        (1, 5, None),
        (1, 7, "b"),
        (1, 9, None),
        (2, 6, "c"),
    ]
    rows += [(1, None, "x"), (None, 5, "x")]
    history = version_history(
        spark.createDataFrame(rows, "k long, at long, v string"), "k", "at"
    )
    assert history.columns == ["k", "v", "valid_from", "valid_to"]
    assert collect_multiset(history) == Counter(
        [(1, "b", 5, 7), (1, "b", 7, 9), (1, None, 9, None), (2, "c", 6, None)]
    )


@pytest.mark.parametrize("few_versions", [0, 16, 1_000])
def test_as_of_join_matches_effective_version_with_skew_on_both_sides(
    spark, as_if_large, few_versions
):
    rng = random.Random(0)
    changes = {(key, rng.randrange(10, 300)) for key in [1] * 60 + [2] * 3}
    keys = rng.choices([1, 1, 1, 2, 3, None], k=2_000)
    records = [(key, rng.choice([None, 150, 150, rng.randrange(320)])) for key in keys]
    records += changes
    history = version_history(
        spark.createDataFrame(list(changes), "k long, at long"), "k", "at"
    )
    expected = Counter()
    for key, event_time in records:
        change_times = [
            ts
            for change_key, ts in changes
            if change_key == key and event_time is not None
        ]
        if any(ts <= event_time for ts in change_times):
            valid_to = min((ts for ts in change_times if ts > event_time), default=None)
            expected[
                key,
                event_time,
                max(ts for ts in change_times if ts <= event_time),
                valid_to,
            ] += 1
    records_df = spark.createDataFrame(records, "k long, seen long")
    assert (
        collect_multiset(join_as_of(records_df, history, "k", "seen", few_versions))
        == expected
    )
