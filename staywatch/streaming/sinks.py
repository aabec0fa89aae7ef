"""Streaming sinks that write to stored tables with exactly-once semantics across restarts.

Spark replays an uncommitted micro-batch with the same batch ID and rows. Upserts are idempotent,
and an append is skipped if its batch ID is already recorded in the manifest.

These streams have no watermark because bookings and logins can arrive weeks late and must still be
counted. State therefore grows with the number of keys and is kept on disk in RocksDB, off the heap.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from staywatch.sources.store import TableStore

_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count requires an extra read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_stream_start_lock = threading.Lock()


def process_available_batches(
    stream: DataFrame,
    store: TableStore,
    table_name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``write_batch`` with each available micro-batch and its batch ID, then stop the query."""
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/{table_name}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(write_batch)
    )
    with _stream_start_lock, _temporary_conf_defaults(
        stream.sparkSession, _STATE_STORE_OPTIONS
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    aggregates: DataFrame,
    store: TableStore,
    table_name: str,
    key_columns: Sequence[str],
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation by key and return the stored table."""
    process_available_batches(
        aggregates,
        store,
        table_name,
        lambda batch_df, _: store.upsert(table_name, batch_df, key_columns),
    )
    return store.read(table_name)


def append_batch_idempotently(
    store: TableStore, table_name: str, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch unless a previous attempt already committed it."""
    manifest = store.manifest(table_name)
    if manifest is None or manifest.notes["batch"] < batch_id:
        store.append(table_name, batch_df, batch=batch_id)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply options the user has not set. A streaming query copies them when it starts."""
    unset_options = [name for name in options if spark.conf.get(name, None) is None]
    for name in unset_options:
        spark.conf.set(name, options[name])
    try:
        yield
    finally:
        for name in unset_options:
            spark.conf.unset(name)
