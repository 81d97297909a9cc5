"""Find likely misspellings: words at Damerau-Levenshtein distance 1 from a much more frequent word.

An inverted index avoids pairwise comparisons. Each common word is indexed by its exact spelling and by its
single-character deletion and wildcard variants. Each query word probes a few index keys, chosen so that it
matches every candidate exactly once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    length,
    lit,
    octet_length,
    overlay,
    sequence,
    sha2,
    size,
    struct,
    substring,
    when,
)

from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import lookup_join

# Markers for wildcard, deletion and hashed keys. Words never contain them, so the key types can't collide.
_BLANK, _SHORTENED, _DIGESTED = " ", "\t", "\n"
_MAX_UNHASHED_BYTES = 64


def spelling_suggestions(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """Suggest a correction for each ``word`` that has candidates at least ``ratio`` times as frequent.

    A candidate differs by inserting, deleting or substituting one code point, or by transposing two adjacent ones.
    Returns ``word``, ``cnt``, the number of ``candidates``, ``suggestion`` and ``suggestion_cnt``. The most
    frequent candidate is suggested, with ties broken by byte order.
    """
    if ratio <= 1:
        raise ValueError(f"ratio must be above 1, not {ratio!r}")
    words = materialize(counts.select("word", "cnt", length("word").alias("length")))
    cnt = col("cnt")
    # Count bounds, one row per word length, prune words that can't match any word of a similar length.
    near_length = explode(sequence(col("length") - 1, col("length") + 1)).alias(
        "length"
    )
    per_length = words.select(near_length, "cnt").groupBy("length")
    count_bounds = per_length.agg(F.min(cnt).alias("least"), F.max(cnt).alias("most"))
    words = lookup_join(words, materialize(count_bounds), ["length"])
    common = words.filter(cnt >= ratio * col("least"))
    rare = words.filter(ratio * cnt <= col("most"))

    # The collected lists are bounded: an index key has at most one word per code point and position.
    by_entry = _build_index_entries(common).groupBy("entry")
    index = materialize(
        by_entry.agg(
            collect_list(cnt).alias("cnts"),
            F.min(struct(-cnt, "word", cnt)).alias("best"),
        )
    )
    num_candidates = size(
        F.filter("cnts", lambda candidate_cnt: candidate_cnt >= ratio * cnt)
    )
    matches = lookup_join(_build_probe_entries(rare), index, ["entry"]).filter(
        col("best.cnt") >= ratio * cnt
    )
    suggestions = matches.groupBy("word", "cnt").agg(
        F.sum(num_candidates).alias("candidates"), F.min("best").alias("best")
    )
    return suggestions.withColumns(
        {"suggestion": col("best.word"), "suggestion_cnt": col("best.cnt")}
    ).drop("best")


def _char_at_offset(offset: int = 0) -> Column:
    return substring("word", col("place") + offset, 1)


def _replace_chars(replacement: Column, num_chars: int = 1) -> Column:
    """Replace ``num_chars`` code points of the word, starting at position ``place``."""
    return overlay("word", replacement, "place", num_chars)


def _delete_char() -> Column:
    """Delete the character at ``place``. Return null if the next character is the same, to avoid duplicates."""
    return when(_char_at_offset() != _char_at_offset(1), _replace_chars(lit("")))


def _build_index_entries(words: DataFrame) -> DataFrame:
    exact_key = when(col("place") == 1, col("word"))
    return _build_variant_entries(
        words,
        exact_key,
        concat(lit(_SHORTENED), _delete_char()),
        _replace_chars(lit(_BLANK)),
    )


def _build_probe_entries(words: DataFrame) -> DataFrame:
    deletion_key = when(col("place") == 1, concat(lit(_SHORTENED), "word"))
    can_transpose = (col("place") < col("length")) & (
        _char_at_offset() != _char_at_offset(1)
    )
    transposed = when(
        can_transpose, _replace_chars(concat(_char_at_offset(1), _char_at_offset()), 2)
    )
    return _build_variant_entries(
        words, deletion_key, _delete_char(), transposed, _replace_chars(lit(_BLANK))
    )


def _build_variant_entries(words: DataFrame, *variants: Column) -> DataFrame:
    positions = words.withColumn("place", explode(sequence(lit(1), "length")))
    entries = positions.select(
        "word", "cnt", explode(array(*variants)).alias("entry")
    ).dropna()
    digest = when(
        octet_length("entry") > _MAX_UNHASHED_BYTES,
        concat(lit(_DIGESTED), sha2("entry", 256)),
    )
    return entries.withColumn("entry", coalesce(digest, "entry"))
