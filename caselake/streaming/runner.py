"""Helpers for starting streaming queries and naming their micro-batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from caselake.operators.cleaning import trusted_rows
from caselake.session import listing_settings, session_settings
from caselake.sources.raw_zone import drop_corrupt_records, stream_snapshots

# State has one entry per distinct record, which outgrows the heap; RocksDB keeps it on disk and
# uploads only each batch's changes to the checkpoint.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, trigger and sizing settings for a streaming query.

    Without an `interval` (such as '5 minutes'), the query processes all available data and stops.
    A backlog is processed in batches of `max_batch_bytes`, so an interruption loses little work.
    `state_partitions` is fixed on the first run and defaults to the shuffle partition count.
    """

    checkpoint_path: str
    interval: str | None = None
    max_batch_bytes: int = 64 * 1024**3
    state_partitions: int | None = None


def valid_records(
    spark: SparkSession, raw_path: str, settings: StreamSettings
) -> DataFrame:
    """Return a stream of cleaned, valid records from incoming snapshots."""
    return trusted_rows(
        drop_corrupt_records(
            stream_snapshots(spark, raw_path, settings.max_batch_bytes)
        )
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, settings: StreamSettings
) -> StreamingQuery:
    """Start or resume a streaming query, blocking until it finishes if no interval is set."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    overrides = _STATE_STORE_CONF | listing_settings(spark)
    if settings.state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    # The query copies the session config on start, so the overrides can be reverted immediately.
    with session_settings(spark, overrides):
        query = writer.trigger(**trigger).start(
            checkpointLocation=settings.checkpoint_path
        )
    if not settings.interval:
        query.awaitTermination()
    return query


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler` on each micro-batch with a batch name that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "the stream's id is not available, so its batches cannot be named"
            )
        handler(batch_df, f"{query_id}/{batch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(stream_df.sparkSession, writer, settings)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for multiple outputs. Lineage is kept, so lost blocks are recomputed."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
