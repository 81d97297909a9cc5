"""Write a stream to a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyweave.plans.scratch import scratch_scope
from tallyweave.sources.store import Commit, Store

_BATCH_PREFIX = "stream-"


def start_store_sink(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[Commit, DataFrame], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch`` and commits it as one batch of ``store``.

    On restart, Spark replays only the last micro-batch, with the same batch id and rows, and the store skips
    it if it was already applied. The checkpoint is kept inside the store. If the two are out of sync because
    the checkpoint was lost, the query fails rather than double-counting its input.

    ``every`` is a trigger interval such as ``"1 minute"``. If omitted, the query processes all available data
    and then stops.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        current = f"{_BATCH_PREFIX}{batch_id}"
        previous = f"{_BATCH_PREFIX}{batch_id - 1}"
        committed = {
            name for name in store.snapshot().batches if name.startswith(_BATCH_PREFIX)
        }
        if not committed <= {current, previous}:
            raise RuntimeError(
                f"the checkpoint is at {current}, but the store holds {', '.join(committed)}"
            )
        with scratch_scope():
            is_new = store.apply(
                current, lambda commit: write_batch(commit, batch), forget=previous
            )
        if not is_new:
            # Stateful operators update their state only when their output is consumed.
            batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=every)
    )
    return writer.option("checkpointLocation", str(store.root / "_checkpoint")).start()
