"""Row keys for tables whose ids may be null or duplicated, and whose other columns may have any name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64

from tallyweave.functions.columns import column


def build_row_key(docs: DataFrame) -> Column:
    """Build a composite key from a row's id and text hash. It is never null, so it is safe to use as a join key."""
    return struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        xxhash64(docs["text"]).alias("text_hash"),
    )


def one_row_per_key(docs: DataFrame, key: Column) -> DataFrame:
    """Deduplicate by ``key``, returning each key with all columns of an arbitrary matching row in the struct ``row``.

    Duplicates are combined map-side before the shuffle, and a later join on the key needs no second shuffle.
    """
    return docs.select(
        key.alias("key"), struct(*map(column, docs.columns)).alias("row")
    ).dropDuplicates(["key"])
