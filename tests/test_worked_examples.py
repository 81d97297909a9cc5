"""Test the queries on small datasets against hand-calculated results."""

from collections import Counter
from datetime import date, datetime
from math import log

import pytest
from pytest import approx

from tallyweave.queries import joins, search, vocabulary
from tests.awkward_tables import write_table
from tests.support import collect_multiset

MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)
# Rows are (article ID, feed, day, text). Article 1 is "a b a b c", article 2 is "a", and article 3 has no words.
LINES = [
    (1, "x", MONDAY, "a b a"),
    (1, "x", TUESDAY, "b\tc"),
    (2, None, TUESDAY, "a"),
    (3, "x", MONDAY, " "),
    (None, "x", None, "B"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    def to_noon_timestamp(day: date | None) -> datetime | None:
        return day and datetime(day.year, day.month, day.day, 12)

    tables = {
        "text_lines": [
            (
                line_id,
                article_id,
                1,
                feed,
                to_noon_timestamp(day),
                to_noon_timestamp(TUESDAY),
                text,
            )
            for line_id, (article_id, feed, day, text) in enumerate(LINES)
        ],
        "phrases": [(1, "a c a"), (2, "B"), (3, None)],
        "left_records": [(key, "l", 0, None) for key in (1, 1, 1, 2, 3, None)],
        "right_records": [(key, "r", 0, None, None) for key in (1, 1, 2, 2, 4, None)],
        "lineitem": [(1, 2.0), (1, 2.0), (2, None), (3, None), (4, 9.0), (99, 9.0)],
        "orders": [(1, 10), (2, 10), (3, 11), (4, 12), (5, 10)],
        "customer": [(10, 0, "m"), (11, 0, None), (12, None, "m")],
        "nation": [(0, "NORTH"), (1, "SOUTH")],
    }
    tables_dir = tmp_path_factory.mktemp("worked")
    for table_name, rows in tables.items():
        write_table(tables_dir / f"{table_name}.parquet", table_name, rows)
    return str(tables_dir)


def test_corpus_totals(spark, data_dir):
    assert collect_multiset(vocabulary.corpus_totals(spark, data_dir)) == Counter(
        [
            ("feed_day", "x", MONDAY, 2, 1, 3, 2),
            ("feed_day", "x", TUESDAY, 1, 0, 2, 2),
            ("feed_day", "x", None, 1, 0, 1, 1),
            ("feed_day", None, TUESDAY, 1, 0, 1, 1),
            ("feed", "x", None, 4, 1, 6, 4),
            ("feed", None, None, 1, 0, 1, 1),
            ("all", None, None, 5, 1, 7, 4),
        ]
    )


def test_vocabulary_growth(spark, data_dir):
    growth_df = vocabulary.vocabulary_growth(spark, data_dir)
    assert sorted(growth_df.collect()) == [(MONDAY, 3, 2, 2, 2), (TUESDAY, 3, 3, 1, 3)]


def test_ranked_vocabulary(spark, data_dir):
    ranked_rows = vocabulary.ranked_vocabulary(spark, data_dir).orderBy("pos").collect()
    assert ranked_rows == [
        ("a", 3, 1, 3 / 7),
        ("b", 2, 2, 5 / 7),
        ("B", 1, 3, 6 / 7),
        ("c", 1, 4, 1),
    ]


def test_article_keywords(spark, data_dir):
    assert sorted(search.article_keywords(spark, data_dir).collect()) == [
        (1, 1, "b", 2, approx(2 + 2 * log(2))),
        (1, 2, "a", 2, 2),
        (1, 3, "c", 1, approx(1 + log(2))),
        (2, 1, "a", 1, 1),
    ]


def test_ranked_search(spark, data_dir):
    # The articles have 5 and 1 words, so their BM25 length normalization terms are 1.8 and 0.6.
    assert sorted(search.ranked_search(spark, data_dir).collect()) == [
        (1, 1, 1, approx(log(1.2) * 4.4 / 3.8 + log(2) * 2.2 / 2.8)),
        (1, 2, 2, approx(log(1.2) * 2.2 / 1.6)),
    ]


def test_join_key_profile(spark, data_dir):
    expected = [
        (1, 3, 2, 6, 0.75),
        (2, 1, 2, 2, 0.25),
        (3, 1, 0, 0, 0),
        (4, 0, 1, 0, 0),
        (None, 1, 1, 0, 0),
    ]
    assert collect_multiset(joins.join_key_profile(spark, data_dir)) == Counter(
        expected
    )


def test_join_chain_totals(spark, data_dir):
    totals_df = joins.join_chain_totals(spark, data_dir)
    assert collect_multiset(totals_df) == Counter(
        [("NORTH", "m", 3, 2, 4), ("NORTH", None, 1, 1, None)]
    )
