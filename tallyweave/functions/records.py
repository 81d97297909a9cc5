"""Column expressions that format, validate and split ``key TAB value`` lines.

Each validation expression returns null for a valid row and an error code for an invalid one, so a single expression
both identifies the rows to quarantine and gives the reason.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    raise_error,
    substring_index,
    when,
)

from tallyweave.functions.text import WORD_PATTERN

TAB = "\t"
# The two fields of a count line: a word, and an unsigned count of at most 15 digits.
COUNT_WORD_PATTERN = rf"\A{WORD_PATTERN}\z"
COUNT_VALUE_PATTERN = r"\A[0-9]{1,15}\z"
# The key of a join record: an optional minus sign followed by ASCII digits.
RECORD_KEY_PATTERN = r"\A-?[0-9]+\z"


def extract_key(line: Column) -> Column:
    """Return the text before the first TAB."""
    return substring_index(line, TAB, 1)


def extract_value(line: Column) -> Column:
    """Return the text after the last TAB."""
    return substring_index(line, TAB, -1)


def record_fault(line: Column, key: Column, value: Column) -> Column:
    """Return an error code unless the line consists of a 64-bit integer ``key``, one TAB and the payload ``value``."""
    return (
        _get_line_format_error(line, key, value)
        .when(~key.rlike(RECORD_KEY_PATTERN), "key_not_an_integer")
        .when(
            (octet_length(key) > 18) & key.try_cast("bigint").isNull(),
            "key_out_of_range",
        )
    )


def count_fault(line: Column, word: Column, count: Column) -> Column:
    """Return an error code unless the line is ``word TAB count``. A negative count means a 32-bit sum overflowed."""
    return (
        _get_line_format_error(line, word, count)
        .when(~word.rlike(COUNT_WORD_PATTERN), "bad_word")
        .when(count.startswith("-"), "negative_count")
        .when(~count.rlike(COUNT_VALUE_PATTERN), "bad_count")
    )


def get_pair_error(key: Column, value: Column) -> Column:
    """Return an error code if a key-value pair would not round-trip through a single unquoted line."""
    key = key.cast("string")
    value = value.cast("string")
    return (
        when(key.isNull(), "null_key")
        .when(value.isNull(), "null_value")
        .when(key.contains(TAB) | _has_line_break(key), "separator_in_key")
        .when(value.contains(TAB) | _has_line_break(value), "separator_in_value")
    )


def format_pair_line(key: Column, value: Column) -> Column:
    """Format a pair as ``key TAB value``. Evaluating this on an invalid pair fails the job."""
    error = get_pair_error(key, value)
    line = concat(key.cast("string"), lit(TAB), value.cast("string"))
    return when(error.isNull(), line).otherwise(
        raise_error(concat(lit("unwritable row: "), error))
    )


def _get_line_format_error(line: Column, key: Column, value: Column) -> Column:
    # With one TAB, exactly one byte separates the key and value. With none, both equal the whole line.
    gap_bytes = octet_length(line) - octet_length(key) - octet_length(value)
    return (
        when(line.isNull(), "null_line")
        .when(_has_line_break(line), "line_break")
        .when(gap_bytes < 1, "missing_field")
        .when(gap_bytes > 1, "extra_field")
    )


def _has_line_break(text: Column) -> Column:
    return text.contains("\n") | text.contains("\r")
