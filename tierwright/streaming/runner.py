"""Start streaming queries that publish to a store and keep their checkpoints alongside its tables."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tierwright.scratch import is_local
from tierwright.sources.store import Store, Table, StagedWrite

# Late data is never dropped, so state never expires. Use RocksDB to keep it on disk instead of on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings that are unset in the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    writer: DataStreamWriter, store: Store, name: str, every: str | None
) -> StreamingQuery:
    """Start or resume a query with trigger interval `every` (e.g. "1 minute"), or with `availableNow` if it is None."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    settings = dict(STATE_STORE_SETTINGS)
    if is_local(store.spark):
        # Spark's default shuffle partition count would open 200 state stores on one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            store.spark.sparkContext.defaultParallelism
        )
    with _apply_default_settings(store.spark, settings):
        return writer.option(
            "checkpointLocation", f"{store.root}/checkpoints/{name}"
        ).start()


def publish_batches(
    stream_df: DataFrame,
    store: Store,
    name: str,
    build_changes: Callable[[DataFrame], Mapping[Table, DataFrame | StagedWrite]],
    every: str | None = None,
) -> StreamingQuery:
    """Commit each micro-batch's changes atomically across all affected tables.

    Spark may replay the last batch after a restart. The store records the last batch ID, which makes writes idempotent.
    """
    last_batch_key = f"{name}_batch"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.progress.get(last_batch_key) == batch_id:
            # Already committed, but the batch must still be computed for the query's state to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            store.publish(build_changes(batch_df), **{last_batch_key: batch_id})

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(publish_batch),
        store,
        name,
        every,
    )


def upsert_batches(
    stream_df: DataFrame, store: Store, table: Table, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch's updated rows into `table`."""
    return publish_batches(
        stream_df, store, table.name, lambda batch_df: {table: batch_df}, every
    )
