"""Running counts and sums, maintained in the ``counts`` table of a store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tallyweave.operators.counting import word_count
from tallyweave.plans.prefilter import filter_by_ids
from tallyweave.plans.scratch import materialize
from tallyweave.sources.store import Commit, Store
from tallyweave.streaming.sink import start_store_sink

COUNTS, SEEN_LINES = "counts", "seen_lines"


def count_file_words(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``cnt`` and ``file_count`` (files containing the word) per ``word`` from ``stream_lines`` output.

    Each file belongs to exactly one batch, so both counts are additive across batches and the query is stateless.
    """

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        per_file = word_count(batch, by=["file_path"]).groupBy("word")
        counts = per_file.agg(F.sum("cnt").alias("cnt"), count("*").alias("file_count"))
        commit.upsert(COUNTS, counts, ["word"], {"cnt": "sum", "file_count": "sum"})

    return start_store_sink(lines, store, write_batch, every=every)


def count_deduplicated_words(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``cnt`` per ``word`` over a stream that may contain duplicates, counting each ``line_id`` once.

    Duplicates can arrive arbitrarily late, so every id is stored in ``seen_lines``, without its text. Each batch
    reads only the stored ids close to its own. Unlike Spark's stateful deduplication, this collapses a heavily
    duplicated line before the shuffle.
    """

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        new_lines = materialize(batch.distinct())
        if commit.has_table(SEEN_LINES):
            seen_ids = materialize(
                filter_by_ids(
                    commit.read(SEEN_LINES), new_lines.select("line_id"), "line_id"
                )
            )
            new_lines = new_lines.join(seen_ids, "line_id", "left_anti")
        commit.append(
            SEEN_LINES,
            new_lines.select("line_id"),
            lambda ids, path: ids.orderBy("line_id").write.parquet(path),
        )
        commit.upsert(COUNTS, word_count(new_lines), ["word"], {"cnt": "sum"})

    return start_store_sink(
        lines.select("line_id", "line"), store, write_batch, every=every
    )


def sum_weights(
    weights: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the 64-bit sum ``cnt``, the number of ``updates`` and ``last_posted_at`` per ``word``."""
    totals = weights.groupBy("word").agg(
        F.sum("cnt").alias("cnt"),
        count("*").alias("updates"),
        F.max("posted_at").alias("last_posted_at"),
    )
    return start_store_sink(totals, store, _upsert_words, "update", every)


def _upsert_words(commit: Commit, changed: DataFrame) -> None:
    commit.upsert(COUNTS, changed, ["word"])
