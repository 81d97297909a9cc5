"""Tokenize text, count words and merge count tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, to_date
from pyspark.sql.types import IntegralType

from tallyweave.functions.columns import column, get_column_type
from tallyweave.functions.text import words


def tokenize(df: DataFrame, text_col: str = "line") -> DataFrame:
    """Explode text into one ``word`` row per token, keeping other columns. Null or blank text yields no rows."""
    other_cols = df.drop(text_col).columns
    if "word" in map(str.lower, other_cols):
        raise ValueError("the input already has a column named word")
    return df.select(
        *map(column, other_cols), explode(words(column(text_col))).alias("word")
    )


def word_pairs(
    df: DataFrame, text_col: str = "line", keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per token for ``sum_by_key``, with the ``keep`` columns, ``word`` and a ``cnt`` of 1."""
    tokens = tokenize(df.select(*map(column, [*keep, text_col])), text_col)
    return tokens.withColumn("cnt", lit(1).cast("bigint"))


def word_count(
    df: DataFrame, text_col: str = "line", by: Sequence[str] = ()
) -> DataFrame:
    """Count word occurrences, returning the ``by`` columns, ``word`` and ``cnt``.

    Partial aggregation runs before the single shuffle, so even the most frequent word shuffles one row per task.
    """
    tokens = tokenize(df.select(*map(column, [*by, text_col])), text_col)
    return tokens.groupBy(*map(column, by), "word").agg(count("*").alias("cnt"))


def article_word_counts(lines: DataFrame) -> DataFrame:
    """Count words per article as ``article_id``, ``word`` and ``cnt``, skipping lines with no article."""
    return word_count(lines.filter(col("article_id").isNotNull()), by=["article_id"])


def with_written_on(lines: DataFrame) -> DataFrame:
    """Add ``written_on``, the date part of ``written_at``, for daily aggregation."""
    return lines.withColumn("written_on", to_date("written_at"))


def sum_by_key(df: DataFrame, key: str = "word", value: str = "cnt") -> DataFrame:
    """Sum integer values per key as a bigint, or null if all are null. Null keys form their own group."""
    _require_integer_column(df, value)
    return df.groupBy(column(key)).agg(F.sum(column(value)).alias(value))


def merge_counts(
    *tables: DataFrame, key: str = "word", value: str = "cnt"
) -> DataFrame:
    """Sum one or more count tables of any integer width by key. Merging is commutative and associative."""
    if not tables:
        raise ValueError("merge_counts needs at least one table")
    if len({get_column_type(table, key) for table in tables}) > 1:
        raise ValueError(f"the tables disagree on the type of {key}")
    for table in tables:
        _require_integer_column(table, value)
    unioned = reduce(
        DataFrame.unionByName,
        (table.select(column(key), column(value)) for table in tables),
    )
    return sum_by_key(unioned, key, value)


def _require_integer_column(df: DataFrame, col_name: str) -> None:
    if not isinstance(data_type := get_column_type(df, col_name), IntegralType):
        raise ValueError(
            f"{col_name} must be an integer column, not {data_type.simpleString()}"
        )
