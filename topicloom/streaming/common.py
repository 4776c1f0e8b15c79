"""Shared streaming helpers for deduplication and exactly-once micro-batch processing."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from topicloom.functions.arrays import Batches
from topicloom.sources.loads import KeyedTable

# Use RocksDB to keep unbounded state on disk. Explicit session configs override these defaults.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the non-null ``key``, regardless of how late duplicates arrive.

    No watermark is set, as it would drop late rows or miss late duplicates, so the state store
    retains every key. Streaming ``dropDuplicates`` has no partial aggregation, so each Arrow batch
    is deduplicated before the shuffle to keep a hot key from overloading a single task.
    """

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its label.

    The label is stable across replays, so loads written under it are idempotent. With an
    ``interval`` such as ``"1 minute"`` the query keeps running; without one it processes all
    available input and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
        )
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
    )
    # A query copies the session config on start, so the original config can be restored afterwards.
    conf = stream.sparkSession.conf
    unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, STATE_SETTINGS[key])
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def upsert_aggregates(
    aggregates: DataFrame, table: KeyedTable, output: str, interval: str | None
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregation into ``table`` as they change."""

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if table.holds(label):
            # A replayed batch must still be evaluated for the aggregation state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, label)

    return start_foreach_batch(aggregates, upsert_batch, output, interval)
