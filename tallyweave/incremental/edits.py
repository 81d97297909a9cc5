"""Incrementally update stored word counts when the source text is edited.

The store has a ``counts`` table and an ``edits`` table with the latest edit for each changed line. The original
text is left in place, and only edited lines are tokenized again. Each batch
writes only the signed count deltas for the affected words.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyweave.operators.counting import merge_counts, word_count, word_pairs
from tallyweave.plans.prefilter import filter_by_ids
from tallyweave.plans.scratch import materialize, scratch_scope
from tallyweave.sources.store import Commit, Store

COUNTS_TABLE = "counts"
EDITS_TABLE = "edits"


def initialize_counts(store: Store, lines: DataFrame) -> bool:
    """Count the original text, deduplicated on ``line_id`` and ``line``. Returns False if already initialized."""
    counts = word_count(lines.select("line_id", "line").distinct())
    return store.apply("starting-counts", lambda commit: _upsert_counts(commit, counts))


def apply_edits(
    store: Store, batch_id: str, lines: DataFrame, edits: DataFrame
) -> bool:
    """Update the stored counts for a batch of edits to ``lines``, the text used to initialize them.

    The latest edit per line is chosen by ``edited_at``, then highest ``edit_id``. Its ``new_line`` replaces or
    inserts the line, or deletes it if null. An edit no newer than the one already applied to its line is
    ignored, so late and replayed edits are safe. Words whose count drops to 0 are removed from the table.
    """

    def apply_batch(commit: Commit) -> None:
        incoming = materialize(_get_latest_edits(edits))
        applied = (
            filter_by_ids(commit.read(EDITS_TABLE), incoming, "line_id")
            if commit.has_table(EDITS_TABLE)
            else incoming.limit(0)
        )
        updates = materialize(_filter_newer_edits(incoming, applied))
        originals = filter_by_ids(
            lines.select("line_id", "line"),
            updates.filter(col("applied").isNull()),
            "line_id",
        )
        old_lines = (
            originals.distinct()
            .select("line")
            .union(updates.select("applied.new_line"))
        )
        decrements = word_pairs(old_lines).withColumn("cnt", -col("cnt"))
        _upsert_counts(
            commit, merge_counts(word_pairs(updates, "new_line"), decrements)
        )
        commit.upsert(EDITS_TABLE, updates.drop("applied"), ["line_id"])

    with scratch_scope():
        return store.apply(batch_id, apply_batch)


def compare_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two count tables into ``word``, ``old_cnt`` and ``new_cnt``, filling missing counts with 0."""
    old = before.withColumnRenamed("cnt", "old_cnt")
    new = after.withColumnRenamed("cnt", "new_cnt")
    return old.join(new, "word", "full").fillna(0, ["old_cnt", "new_cnt"])


def _upsert_counts(commit: Commit, deltas: DataFrame) -> None:
    commit.upsert(COUNTS_TABLE, deltas, ["word"], {"cnt": "sum"}, gone_at_zero="cnt")


def _get_latest_edits(edits: DataFrame) -> DataFrame:
    latest_edit = F.max(struct("edited_at", "edit_id", "new_line")).alias("winner")
    return edits.groupBy("line_id").agg(latest_edit).select("line_id", "winner.*")


def _filter_newer_edits(incoming: DataFrame, applied: DataFrame) -> DataFrame:
    """Drop stale incoming edits and return the rest, each with the ``applied`` edit it supersedes, if any."""
    previous = applied.select(
        "line_id", struct("edited_at", "edit_id", "new_line").alias("applied")
    )
    is_newer = struct("edited_at", "edit_id") > struct(
        "applied.edited_at", "applied.edit_id"
    )
    return incoming.join(previous, "line_id", "left").filter(
        col("applied").isNull() | is_newer
    )
