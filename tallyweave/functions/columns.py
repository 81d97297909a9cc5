"""Helpers for columns with caller-defined names and types."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, xxhash64
from pyspark.sql.types import DataType, IntegralType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return a top-level column by name, even if the name contains dots or backticks."""
    return col(quoted(name))


def get_column_type(df: DataFrame, name: str) -> DataType:
    """Return the data type of a top-level column."""
    return df.select(column(name)).schema[0].dataType


def filter_not_null(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep rows where all named columns are non-null. Unlike ``dropna``, this is pushed down to a Parquet scan."""
    return df.filter(reduce(and_, (column(name).isNotNull() for name in names)))


def hash_key_columns(df: DataFrame, names: Sequence[str]) -> Column:
    """Return a 64-bit hash of the named columns that is independent of integer width."""
    is_integer = {
        name: isinstance(get_column_type(df, name), IntegralType) for name in names
    }
    return xxhash64(
        *(
            column(name).cast("bigint") if is_integer[name] else column(name)
            for name in names
        )
    )


def widen_to_decimal(count: Column | str) -> Column:
    """Cast a 64-bit count to decimal, so that the product of two counts is exact and can't overflow."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(19,0)")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division."""
    return call_function("div", dividend, divisor)
