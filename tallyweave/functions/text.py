"""Column expressions that split text into words."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    greatest,
    lit,
    regexp_extract_all,
)

# A word is a sequence of characters other than the five delimiters: space, TAB, LF, CR and form feed.
WORD_PATTERN = r"[^ \t\n\r\f]+"


def words(text: Column | str) -> Column:
    """Split ``text`` into words, preserving order and duplicates. Returns null for null text.

    Case and punctuation are preserved, so ``Cat``, ``cat`` and ``cat,`` differ. Non-delimiter whitespace, such as
    vertical tab or no-break space, is part of a word.
    """
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_windows(word_array: Column, width: int) -> Column:
    """Build a sliding window struct per position, with that word as ``w0`` and the next ones as ``w1``, ``w2``, ...

    Fields past the end of the array are null. The array is zipped with shifted copies of itself, so
    the cost is linear in the line length.
    """
    length = greatest(array_size(word_array), lit(0))
    shifted = [
        F.slice(word_array, offset + 1, length).alias(f"w{offset}")
        for offset in range(width)
    ]
    return arrays_zip(*shifted)
