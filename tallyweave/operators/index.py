"""Build an inverted index from each word to the articles that contain it."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
)

from tallyweave.functions.columns import integer_divide
from tallyweave.plans.ranking import with_band_offset
from tallyweave.plans.scratch import materialize
from tallyweave.plans.sizes import require_positive


def inverted_index(article_counts: DataFrame, block_size: int = 1000) -> DataFrame:
    """Build posting lists sorted by article id, in blocks of ``word``, ``block_no``, ``article_ids`` and ``cnts``.

    The output is sorted, and only a word's last block can be shorter than ``block_size``. Postings are globally
    sorted and packed into short lists within each partition, then split and merged into blocks. As a result, no
    task holds the full posting list of a frequent word, and only packed arrays are shuffled after the sort.
    """
    require_positive("block_size", block_size)
    postings = article_counts.select(
        "word", col("article_id").cast("bigint"), col("cnt").cast("bigint")
    )
    schema = "word string, article_ids array<bigint>, cnts array<bigint>"
    posting_lists = postings.orderBy("word", "article_id").mapInArrow(
        _build_posting_lists, schema
    )
    posting_lists = materialize(
        posting_lists.withColumns(
            {"band": col("article_ids")[0], "length": F.size("cnts")}
        )
    )
    segments = _split_at_block_boundaries(
        with_band_offset(posting_lists, "word", "length", "before"), block_size
    )

    sorted_segments = sort_array(collect_list(struct("band", "article_ids", "cnts")))
    merge_exprs = [
        flatten(sorted_segments[name]).alias(name) for name in ("article_ids", "cnts")
    ]
    # Range partitioning co-locates each block's segments and orders the blocks in a single shuffle.
    block_keys = ["word", "block_no"]
    return (
        segments.repartitionByRange(*block_keys)
        .groupBy(*block_keys)
        .agg(*merge_exprs)
        .sortWithinPartitions(*block_keys)
    )


def _build_posting_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse consecutive rows with the same word into one posting list row within each batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["word"])
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends])
        list_arrays = [
            pa.ListArray.from_arrays(offsets, batch[name])
            for name in ("article_id", "cnt")
        ]
        yield pa.record_batch(
            [runs.values, *list_arrays], names=["word", "article_ids", "cnts"]
        )


def _split_at_block_boundaries(posting_lists: DataFrame, block_size: int) -> DataFrame:
    """Split each list into one segment per block it overlaps. ``before`` is its offset in the word's postings."""
    offset, size = col("before"), lit(block_size)
    block_numbers = sequence(
        integer_divide(offset, size), integer_divide(offset + col("length") - 1, size)
    )
    block_start = (col("block_no") * size - offset).cast("int")
    slice_start = greatest(block_start, lit(0))
    slice_exprs = [
        F.slice(name, slice_start + 1, block_start + size - slice_start).alias(name)
        for name in ("article_ids", "cnts")
    ]
    per_block = posting_lists.withColumn("block_no", explode(block_numbers))
    return per_block.select("word", col("block_no").cast("int"), "band", *slice_exprs)
