"""Track the latest reading for each location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadloom.functions.common import descending
from roadloom.functions.flow import congestion_level, ratio_or_free_flow
from roadloom.schemas import build_schema
from roadloom.streaming.tracking import Tracker

_STATUS_SCHEMA = build_schema(
    location_name="string",
    ingested_at="bigint",
    current_speed_kmh="int",
    congestion_ratio="double",
    road_closed="boolean",
    readings_seen="bigint",
)


class LiveStatus(Tracker):
    """Keeps one row per location. An older reading that arrives late only increments `readings_seen`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _STATUS_SCHEMA)

    def step(self, batch_df: DataFrame, pending_df: DataFrame) -> DataFrame:
        value_columns = ["current_speed_kmh", "congestion_ratio", "road_closed"]
        latest_reading = F.min(F.struct(descending("ingested_at"), *value_columns))
        return (
            batch_df.withColumns(
                {"congestion_ratio": ratio_or_free_flow(), "readings_seen": F.lit(1)}
            )
            .select(*_STATUS_SCHEMA.names)
            .unionByName(pending_df)
            .groupBy("location_name")
            .agg(
                F.max("ingested_at").alias("ingested_at"),
                *(latest_reading[name].alias(name) for name in value_columns),
                F.sum("readings_seen").alias("readings_seen"),
            )
            .withColumn("is_settled", F.lit(False))
        )

    def report(self) -> DataFrame:
        level = congestion_level(F.col("congestion_ratio"), F.col("road_closed"))
        return (
            self.rows()
            .withColumn("road_closed", level)
            .withColumnRenamed("road_closed", "congestion_level")
        )
