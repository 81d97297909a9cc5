"""Prefilter a very large table before a shuffle join with a much smaller one."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    floor,
    lit,
    shiftright,
)
from pyspark.sql.types import IntegralType, StringType

from tallyweave.functions.columns import hash_key_columns, get_column_type
from tallyweave.plans.sizes import fits_broadcast
from tallyweave.plans.skew import lookup_join

# Maximum Bloom filter size in 64-bit words. The false positive rate is about 4% at 8 million keys.
_BLOOM_FILTER_WORDS = 2**20
# Each key sets three bits in one word, selected by the 6-bit slices of its hash at these offsets.
_BIT_OFFSETS = (40, 46, 52)
_MAX_RANGES = 32


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of ``table`` whose key appears in ``batch``, possibly with false positives.

    Intended for a batch too large to broadcast. A fixed-size Bloom filter of its keys is broadcast instead, so
    the table is scanned but most rows skip the shuffle. More keys only raise the false positive rate. Spark
    injects its own runtime Bloom filter only when the batch has a selective predicate.
    """
    key_types = [get_column_type(df, key) for df in (table, batch) for key in keys]
    is_hash_compatible = all(
        isinstance(dtype, IntegralType) or dtype == StringType() for dtype in key_types
    )
    if not is_hash_compatible or fits_broadcast(batch) or fits_broadcast(table):
        return table
    return apply_bloom_filter(table, batch, keys)


def apply_bloom_filter(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``table`` with a Bloom filter built from the integer or string keys of ``batch``."""
    word_index, mask = _word_index_and_mask(hash_key_columns(batch, keys))
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = _word_index_and_mask(hash_key_columns(table, keys))
    might_contain = (col("_word") == word_index) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return table.join(broadcast(bloom_filter), might_contain, "left_semi")


def filter_by_ids(table: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose integer ``key`` appears in ``ids``. Both inputs should be materialized.

    The IDs are summarized as a few range predicates that are pushed down to the scan. If the table is roughly
    sorted by its key, only the row groups overlapping those ranges are read.
    """
    key_col = col(key)
    min_id, max_id = ids.agg(F.min(key_col), F.max(key_col)).first()
    if min_id is None:
        return table.filter(lit(False))
    bucket = floor(
        (key_col.cast("double") - float(min_id)) * (_MAX_RANGES / (max_id - min_id + 1))
    )
    ranges = ids.groupBy(bucket).agg(F.min(key_col), F.max(key_col)).collect()
    candidates = table.filter(
        reduce(or_, (key_col.between(low, high) for _, low, high in ranges))
    )
    return lookup_join(
        prefilter_by_keys(candidates, ids, [key]), ids.select(key), [key], "left_semi"
    )


def _word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_OFFSETS
    )
    bits = (call_function("shiftleft", one, position) for position in bit_positions)
    return key_hash.bitwiseAND(_BLOOM_FILTER_WORDS - 1), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )
