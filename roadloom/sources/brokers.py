"""Message brokers backed by a Kafka cluster or, for archiving and replay, a folder of Parquet files.

Both return rows with the `TOPIC_MESSAGE` schema, so jobs can use them interchangeably.
"""

import threading
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadloom.schemas import TOPIC_MESSAGE
from roadloom.sources.storage import read_parquet, stream_parquet
from roadloom.streaming.runner import StreamConfig, append_to_parquet

# Session settings with this prefix, such as `spark.roadloom.kafka.security.protocol`, configure the Kafka client.
KAFKA_SETTINGS_PREFIX = "spark.roadloom.kafka."

_LOG_APPEND_TIME = 1

# Serialize writes, because Spark jobs that append to the same folder share a staging directory.
_FOLDER_WRITE_LOCK = threading.RLock()

# Maps Kafka connector column names to `TOPIC_MESSAGE` column names.
_KAFKA_COLUMNS = {
    "partition": "partition_no",
    "offset": "msg_offset",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "broker_time",
    "timestampType": "broker_time_type",
}


class Broker(Protocol):
    """Interface for reading and writing topic messages."""

    spark: SparkSession

    def read(self, *topics: str) -> DataFrame:
        """Read the messages currently in the topics as a batch DataFrame."""

    def subscribe(self, *topics: str) -> DataFrame:
        """Read the topics as a streaming DataFrame."""

    def publish(self, topic: str, messages: DataFrame) -> None:
        """Append rows of `msg_key` and `msg_value` to the topic."""


@dataclass(frozen=True)
class KafkaBroker:
    """Broker backed by a Kafka cluster. Requires Spark's `spark-sql-kafka-0-10` package.

    By default, a new subscriber starts at the latest offsets and skips offsets deleted by retention;
    `feeds.audits.audit_offsets` reports the gaps. `options` are passed to the connector.
    """

    spark: SparkSession
    servers: str
    starting_offsets: str = "latest"
    fail_on_data_loss: bool = False
    max_rows_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, *topics: str) -> DataFrame:
        return self._load(self.spark.read, topics)

    def subscribe(self, *topics: str) -> DataFrame:
        reader = self.spark.readStream.option("startingOffsets", self.starting_offsets)
        if self.max_rows_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", self.max_rows_per_batch)
        return self._load(reader, topics)

    def publish(self, topic: str, messages: DataFrame) -> None:
        options = {
            "topic": topic,
            "kafka.acks": "all",
            "kafka.compression.type": "snappy",
            **self._connection(),
        }
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.format("kafka").options(**options).mode("append").save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _load(self, reader, topics: tuple[str, ...]) -> DataFrame:
        options = {
            "subscribe": ",".join(topics),
            "failOnDataLoss": self.fail_on_data_loss,
            **self._connection(),
        }
        records = reader.format("kafka").options(**options).load()
        return records.withColumnsRenamed(_KAFKA_COLUMNS).select(*TOPIC_MESSAGE.names)


@dataclass(frozen=True)
class FolderBroker:
    """Broker backed by Parquet files at `path`.

    Reads all topics if none are specified. Subscribers receive messages from `starting_at` onward.

    Streams read whole files, so `max_rows_per_batch` is only guaranteed for folders written by this class
    with the same setting, which caps file size so that `files_per_batch` files fit in one micro-batch.
    """

    spark: SparkSession
    path: str
    max_rows_per_batch: int | None = None
    files_per_batch: int = 8
    fail_on_data_loss: bool = True
    starting_at: datetime | None = None

    def read(self, *topics: str) -> DataFrame:
        return _filter_topics(
            read_parquet(self.spark, self.path, TOPIC_MESSAGE), topics
        )

    def subscribe(self, *topics: str) -> DataFrame:
        options = {"ignoreMissingFiles": not self.fail_on_data_loss}
        if self.max_rows_per_batch:
            options["maxFilesPerTrigger"] = self._max_files()
        messages = _filter_topics(
            stream_parquet(self.spark, self.path, TOPIC_MESSAGE, **options), topics
        )
        return (
            messages.filter(F.col("broker_time") >= self.starting_at)
            if self.starting_at
            else messages
        )

    def publish(self, topic: str, messages: DataFrame) -> None:
        """Append messages to the topic. The Kafka partition and offset do not apply to a folder and are null."""
        metadata_columns = {
            "topic": F.lit(topic),
            "partition_no": F.lit(None).cast("int"),
            "msg_offset": F.lit(None).cast("bigint"),
            "broker_time": F.current_timestamp(),
            "broker_time_type": F.lit(_LOG_APPEND_TIME),
        }
        self.mirror(
            messages.select("msg_key", "msg_value").withColumns(metadata_columns)
        )

    def mirror(self, messages: DataFrame) -> None:
        """Append messages from another source, preserving their offsets and timestamps."""
        writer = (
            messages.select(*TOPIC_MESSAGE.names)
            .write.mode("append")
            .partitionBy("topic")
        )
        with _FOLDER_WRITE_LOCK:
            writer.options(**self._file_size()).parquet(self.path)

    def start_mirroring(
        self, messages: DataFrame, stream_config: StreamConfig
    ) -> StreamingQuery:
        """Mirror a stream with exactly-once semantics. The stream must be the folder's only writer."""
        df = messages.select(*TOPIC_MESSAGE.names)
        return append_to_parquet(
            df, self.path, stream_config, ["topic"], **self._file_size()
        )

    def _file_size(self) -> dict[str, int]:
        return (
            {"maxRecordsPerFile": self.max_rows_per_batch // self._max_files()}
            if self.max_rows_per_batch
            else {}
        )

    def _max_files(self) -> int:
        return min(self.files_per_batch, self.max_rows_per_batch)


def kafka_options(spark: SparkSession) -> dict[str, str]:
    """Extract the connector options for `KafkaBroker.options` from the session settings."""
    return {
        f"kafka.{name.removeprefix(KAFKA_SETTINGS_PREFIX)}": value
        for name, value in spark.conf.getAll.items()
        if name.startswith(KAFKA_SETTINGS_PREFIX)
    }


def _filter_topics(messages: DataFrame, topics: tuple[str, ...]) -> DataFrame:
    return messages.filter(F.col("topic").isin(*topics)) if topics else messages
