"""Rate-limited ingestion of topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadloom.schemas import TOPIC_MESSAGE, build_schema
from roadloom.session import run_concurrently
from roadloom.sources.versioned import LoadId, VersionedTable
from roadloom.streaming.runner import StreamConfig, for_each_batch

_PARTITION_KEY = ["topic", "partition_no"]


class LandingZone:
    """Stores raw stream messages in `messages` and the row count of each micro-batch in `batches`."""

    def __init__(self, spark: SparkSession, path: str):
        self.messages = VersionedTable(spark, f"{path}/messages", TOPIC_MESSAGE)
        self.batches = VersionedTable(
            spark,
            f"{path}/batches",
            build_schema(batch_no="bigint", row_count="bigint"),
        )

    def start(self, messages: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start ingesting a message stream. The broker's `max_rows_per_batch` limits the batch size."""
        return for_each_batch(messages, self._land, config)

    def summary(self) -> DataFrame:
        """Return ingestion stats per topic partition, with the non-empty batch count and largest batch size."""
        non_empty_batches = self.batches.read().filter(F.col("row_count") > 0)
        messages_by_partition = self.messages.read().groupBy(*_PARTITION_KEY)
        return (
            messages_by_partition.agg(
                F.count("*").alias("row_count"),
                F.coalesce(F.sum(F.length("msg_value")), F.lit(0)).alias("value_bytes"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
            )
            .withColumn("batch_count", non_empty_batches.agg(F.count("*")).scalar())
            .withColumn(
                "largest_batch_rows", non_empty_batches.agg(F.max("row_count")).scalar()
            )
        )

    def _land(self, batch_df: DataFrame, load_id: LoadId) -> None:
        batch_stats = batch_df.agg(
            F.lit(load_id.number).cast("long").alias("batch_no"),
            F.count("*").alias("row_count"),
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.messages.append(batch_df, load_id),
            lambda: self.batches.append(batch_stats, load_id),
        )
