"""Find exact matches of saved phrases in lines of text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    split,
    xxhash64,
)

from tallyweave.functions.text import words
from tallyweave.plans.prefilter import apply_bloom_filter
from tallyweave.plans.scratch import materialize

# Caps the size of the broadcast first-word filter. More phrases only increase its false positive rate.
_PREFIX_FILTER_SLOTS = 2**20


def phrase_counts(lines: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the match count ``hits``, matching line count ``line_rows`` and ``first_line_id`` per ``phrase_id``.

    Matches are on whole words, may overlap and never span lines; delimiters between words are ignored.
    A null, blank or unmatched phrase gets zero counts and a null ``first_line_id``.
    """
    normalized_phrases = phrases.select(
        "phrase_id", array_join(words("phrase"), " ").alias("wording")
    )
    # Materialize because row_no is nondeterministic and can change if the input is scanned again.
    candidates = materialize(
        find_candidate_matches(
            lines, normalized_phrases.select("wording").filter(col("wording") != "")
        )
    )
    match_stats = candidates.groupBy("wording").agg(
        count("*").alias("hits"),
        count_distinct("row_no").alias("line_rows"),
        F.min("line_id").alias("first_line_id"),
    )
    return (
        normalized_phrases.join(match_stats, "wording", "left")
        .drop("wording")
        .fillna(0, ["hits", "line_rows"])
    )


def find_candidate_matches(
    lines: DataFrame, normalized_phrases: DataFrame
) -> DataFrame:
    """Return ``row_no``, ``line_id`` and ``wording`` for each n-gram matching a phrase, plus a few false positives.

    Two filters are broadcast, with a fixed size regardless of the number of phrases, and no text is shuffled. A
    prefix filter maps each first word to its possible phrase lengths, so only those n-grams are generated. A Bloom
    filter then checks them against the full phrases.
    """
    terms = split("wording", " ")
    prefix_filter = normalized_phrases.groupBy(_slot(terms[0]).alias("slot")).agg(
        bit_or(_length_bitmask(size(terms))).alias("length_bits")
    )
    # This set stays small: d distinct phrase lengths require more than d * d / 2 words.
    phrase_lengths = normalized_phrases.agg(collect_set(size(terms))).scalar()

    tokenized = lines.select(
        monotonically_increasing_id().alias("row_no"),
        "line_id",
        words("line").alias("words"),
    )
    tokens = tokenized.select("*", posexplode("words").alias("place", "word"))
    start_tokens = tokens.join(
        broadcast(prefix_filter), _slot(col("word")) == col("slot")
    )
    position, length = col("place"), col("length")
    is_valid_length = (col("length_bits").bitwiseAND(_length_bitmask(length)) != 0) & (
        position + length <= size("words")
    )
    ngrams = (
        start_tokens.withColumn("lengths", phrase_lengths)
        .withColumn("length", explode("lengths"))
        .filter(is_valid_length)
    )
    ngram_text = array_join(F.slice("words", position + 1, length), " ").alias(
        "wording"
    )
    return apply_bloom_filter(
        ngrams.select("row_no", "line_id", ngram_text), normalized_phrases, ["wording"]
    )


def _slot(word: Column) -> Column:
    return xxhash64(word).bitwiseAND(_PREFIX_FILTER_SLOTS - 1)


def _length_bitmask(length: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), length % 64)
