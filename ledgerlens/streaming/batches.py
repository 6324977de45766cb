"""Exactly-once processing of micro-batches into a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerlens.sources.compaction import compact
from ledgerlens.sources.scratch import scratch_area
from ledgerlens.sources.store import Commit, Store

# Number of micro-batches between compactions of the small directories they append.
BATCHES_PER_COMPACTION = 64


def commit_each_batch(
    stream_df: DataFrame, store: Store, apply_batch: Callable[[DataFrame, Commit], None]
) -> DataStreamWriter:
    """Return a writer that applies each micro-batch of a stateless stream as one commit to the store.

    Spark can replay the last batch after a restart. Each commit records its batch ID, so batches
    that are already committed are skipped and writes stay idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.properties.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{store.root} is at batch {last_batch_id}, but its checkpoint is only at {batch_id}"
            )
        if batch_id > last_batch_id:
            with scratch_area(store.spark), store.commit(batch_id=batch_id) as commit:
                apply_batch(batch_df, commit)
                if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                    compact(commit)

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{store.root}/_checkpoint"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
