from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweave import merge_counts, sum_by_key, tokenize, word_count, word_pairs
from tallyweave.sources.tables import read_table
from tests.support import collect_multiset, count_words, final_plan, make_lines_df

TEXTS = st.lists(
    st.none()
    | st.text(" \t\n\r\f\vaAf,\N{NO-BREAK SPACE}\N{GRINNING FACE}", max_size=20),
    max_size=8,
)


def test_tokenize_preserves_duplicates_and_other_columns(spark):
    lines_df = spark.createDataFrame(
        [(1, " a  a\tb\f"), (2, None), (3, " ")], ["doc.id", "text"]
    )
    assert collect_multiset(tokenize(lines_df, "text")) == {(1, "a"): 2, (1, "b"): 1}


def test_tokenize_rejects_existing_word_column(spark):
    with pytest.raises(ValueError, match="already has"):
        tokenize(spark.createDataFrame([("a", "b")], "Word string, line string"))


@settings(max_examples=10, deadline=None, database=None)
@given(TEXTS, TEXTS)
def test_merged_partial_counts_match_full_count(spark, first, second):
    merged_df = merge_counts(
        word_count(make_lines_df(spark, first)),
        word_pairs(make_lines_df(spark, second)),
    )
    assert dict(merged_df.collect()) == count_words(first + second)


def test_sums_are_64_bit_and_preserve_zeros_and_nulls(spark):
    rows = [
        ("big", 2**31 - 1),
        ("big", 1),
        ("zero", 4),
        ("zero", -4),
        ("none", None),
        (None, 3),
        ("", 1),
    ]
    sums_df = sum_by_key(spark.createDataFrame(rows, "word string, cnt int"))
    assert dict(sums_df.collect()) == {
        "big": 2**31,
        "zero": 0,
        "none": None,
        None: 3,
        "": 1,
    }
    assert collect_multiset(sum_by_key(sums_df)) == collect_multiset(sums_df)


def test_sum_raises_on_64_bit_overflow(spark):
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        sum_by_key(
            spark.createDataFrame(
                [("a", 2**63 - 1), ("a", 1)], "word string, cnt bigint"
            )
        ).collect()


def test_merge_accepts_mixed_integer_types_and_a_single_table(spark):
    int_df = spark.createDataFrame([("a", 2), ("b", 1)], "word string, cnt int")
    bigint_df = spark.createDataFrame(
        [(2**40, "a"), (1, "c")], "cnt bigint, word string"
    )
    assert collect_multiset(merge_counts(int_df, bigint_df)) == Counter(
        [("a", 2**40 + 2), ("b", 1), ("c", 1)]
    )
    assert merge_counts(int_df).dtypes == [("word", "string"), ("cnt", "bigint")]


@pytest.mark.parametrize(
    "schemas",
    [
        [],
        ["word string, cnt double"],
        ["word string, cnt int", "word string, cnt string"],
        ["word string, cnt int", "word int, cnt int"],
    ],
)
def test_merge_rejects_missing_inputs_and_incompatible_schemas(spark, schemas):
    with pytest.raises(ValueError):
        merge_counts(*(spark.createDataFrame([], schema) for schema in schemas))


def test_word_count_reads_one_column_and_shuffles_only_partial_counts(spark, data_root):
    plan = final_plan(
        word_count(read_table(spark, str(data_root / "sf0.001"), "text_lines"))
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_count")
    assert "ReadSchema: struct<line:string>" in plan
    assert "Python" not in plan
