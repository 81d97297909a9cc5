"""Incrementally update stored word counts without reprocessing previously loaded text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyweave.incremental.periods import Period, load_periods
from tallyweave.operators.counting import tokenize
from tallyweave.sources.store import Commit, Store

COUNTS = "counts"


def load_text_batch(store: Store, batch_id: str, lines: DataFrame) -> bool:
    """Merge one batch of ``line`` and ``received_at`` rows into the store's ``counts`` table.

    The table tracks ``cnt``, ``first_seen`` and ``last_seen`` for each ``word``. Returns
    False if the batch was already applied.
    """
    return store.apply(batch_id, lambda commit: _upsert_word_counts(commit, lines))


def load_history(store: Store, lines: DataFrame, periods: Sequence[Period]) -> None:
    """Incrementally load ``lines``, one batch per ``received_at`` period. Rerun to resume or pick up new rows."""

    def load_period(commit: Commit, period: Period) -> None:
        _upsert_word_counts(commit, period.rows_of(lines, "received_at"))

    load_periods(store, lines.select("received_at"), periods, load_period)


def _upsert_word_counts(commit: Commit, lines: DataFrame) -> None:
    per_word = tokenize(lines.select("received_at", "line")).groupBy("word")
    timestamp_aggs = [
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    ]
    merge_aggs = {"cnt": "sum", "first_seen": "min", "last_seen": "max"}
    commit.upsert(
        COUNTS,
        per_word.agg(count("*").alias("cnt"), *timestamp_aggs),
        ["word"],
        merge_aggs,
    )
