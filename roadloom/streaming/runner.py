"""Helpers to start streaming queries, await their termination and monitor dropped late rows."""

import json
import logging
import math
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress

from roadloom.functions.times import WATERMARK_MINUTES
from roadloom.session import configured, use_default_settings
from roadloom.sources.storage import Folder, backlog_bytes, is_local_mode
from roadloom.sources.versioned import LoadId

log = logging.getLogger(__name__)

LIVE_INTERVAL = "15 minutes"
WATERMARK = f"{WATERMARK_MINUTES} minutes"

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Applied unless overridden in the session config.
_STREAM_DEFAULTS = {
    # State grows with the road network, so store it off-heap. Disabling row count tracking saves a read per write.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merging sessions before the shuffle reduces skew from hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Cached micro-batches are too short-lived to benefit from compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# Changelog checkpointing retains each state store's write buffer between batches,
# which uses too much memory on an executor with many stores.
_MANY_STORES_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false"
}

# On a local disk, the default checkpoint file manager spawns several processes per file rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}

# All files present at startup are processed in one batch, and Spark never splits a state partition.
BACKLOG_BYTES_PER_PARTITION = 8 * 1024 * 1024

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MIN_CLUSTER_PARTITIONS = 32
# Each partition adds overhead to every later batch, so beyond this limit a backlog is allowed to spill to disk.
_MAX_PARTITIONS_PER_CORE = 32
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an `interval`, the query processes all available input and stops. On restart it resumes from the checkpoint.
    """

    checkpoint: str
    interval: str | None = None


def append_to_parquet(
    stream_df: DataFrame,
    path: str,
    config: StreamConfig,
    partition_by: Sequence[str] = (),
    **options: int,
) -> StreamingQuery:
    """Append a stream to a Parquet directory, with exactly-once semantics across restarts."""
    writer = (
        stream_df.writeStream.format("parquet")
        .options(path=path, **options)
        .partitionBy(*partition_by)
    )
    return _start_query(stream_df, writer, config)


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, LoadId], None],
    config: StreamConfig,
) -> StreamingQuery:
    """Call `handler` with each micro-batch and a `LoadId` that is stable across replays of that batch."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID and its batch IDs are both scoped to the checkpoint, so they reset together.
        query_id = json.loads(
            Folder(batch_df.sparkSession, config.checkpoint).read_text("metadata")
        )["id"]
        handler(batch_df, LoadId(query_id, batch_id))

    return _start_query(
        stream_df, stream_df.writeStream.foreachBatch(handle_batch), config
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def count_dropped_late_rows(*progress_updates: StreamingQueryProgress) -> int:
    """Count rows dropped by the watermark. This is a lower bound, as aggregations count pre-aggregated rows."""
    return sum(
        operator.numRowsDroppedByWatermark
        for progress in progress_updates
        for operator in progress.stateOperators
    )


class LateDataListener(StreamingQueryListener):
    """Logs a warning for every batch that drops late rows."""

    def onQueryStarted(self, event) -> None:
        log.info("query %s started", event.id)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if dropped_count := count_dropped_late_rows(progress):
            log.warning(
                "%s dropped at least %d late rows in batch %d",
                progress.sink.description,
                dropped_count,
                progress.batchId,
            )

    def onQueryTerminated(self, event) -> None:
        log.info("query %s ended", event.id)


def _start_query(
    stream_df: DataFrame, writer: DataStreamWriter, config: StreamConfig
) -> StreamingQuery:
    spark = stream_df.sparkSession
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    base_partitions = _state_partitions(spark)
    target_partitions = min(
        math.ceil(backlog_bytes(stream_df) / BACKLOG_BYTES_PER_PARTITION),
        base_partitions * _MAX_PARTITIONS_PER_CORE,
    )
    defaults = (
        _STREAM_DEFAULTS
        | {_SHUFFLE_PARTITIONS_KEY: str(base_partitions)}
        | (_MANY_STORES_DEFAULTS if target_partitions > base_partitions else {})
    )
    if is_local_mode(spark) and Folder(spark, config.checkpoint).is_local():
        defaults |= _LOCAL_DISK_DEFAULTS
    # A query copies the session config at startup, so these settings only need to apply until it has started.
    with _START_LOCK, use_default_settings(spark, defaults):
        overrides = (
            {_SHUFFLE_PARTITIONS_KEY: str(target_partitions)}
            if target_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
            else {}
        )
        with configured(spark, overrides):
            return (
                writer.option("checkpointLocation", config.checkpoint)
                .trigger(**trigger)
                .start()
            )


def _state_partitions(spark: SparkSession) -> int:
    """Return the default number of state partitions: one per core.

    The count is fixed for the lifetime of the stream, so a minimum applies in case the cluster is still starting up.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local_mode(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
