"""Inactivity detection for locations that stop sending readings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadloom.functions.times import WATERMARK_MINUTES
from roadloom.schemas import build_schema
from roadloom.streaming.tracking import Tracker

# A location's activity interval and the start of its next interval, all in epoch seconds.
_ACTIVITY_SCHEMA = build_schema(
    location_name="string",
    first="bigint",
    last="bigint",
    next_first="bigint?",
    is_silent="boolean",
)


class InactivityTracker(Tracker):
    """Reports a gap as soon as the watermark is more than `timeout_minutes` past a location's last reading.

    `resumed_at` is set if the location starts reporting again. Readings older than the watermark are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        timeout_minutes: int = 45,
        watermark_minutes: int = WATERMARK_MINUTES,
    ):
        super().__init__(spark, path, _ACTIVITY_SCHEMA)
        self._quiet_seconds = timeout_minutes * 60
        self._delay_seconds = watermark_minutes * 60

    def step(self, batch_df: DataFrame, pending_df: DataFrame) -> DataFrame:
        epoch_seconds = F.floor(F.col("ingested_at") / 1000)
        activity = (
            batch_df.select(
                "location_name",
                epoch_seconds.alias("first"),
                epoch_seconds.alias("last"),
            )
            # Each location's latest interval is pending, so the previous watermark can be derived from those rows.
            .filter(
                F.coalesce(F.col("last") >= self._watermark(pending_df), F.lit(True))
            ).unionByName(pending_df.select("location_name", "first", "last"))
        )
        next_start = F.col("next_first")
        watermark = F.col("watermark")
        status_flags = {
            "is_silent": F.coalesce(next_start, watermark) - F.col("last")
            > self._quiet_seconds,
            "is_settled": F.coalesce(next_start <= watermark, F.lit(False)),
        }
        return (
            # A reportable gap cannot fit in a time bucket as wide as the timeout, so keep only each bucket's min and max.
            activity.groupBy(
                "location_name", F.floor(F.col("first") / self._quiet_seconds)
            )
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .withColumn(
                "next_first",
                F.lead("first").over(
                    Window.partitionBy("location_name").orderBy("first")
                ),
            )
            .withColumn("watermark", self._watermark(activity))
            .withColumns(status_flags)
            .filter(F.col("is_silent") | ~F.col("is_settled"))
        )

    def report(self) -> DataFrame:
        gaps = self.rows().filter("is_silent")
        return gaps.select(
            "location_name",
            F.timestamp_seconds("last").alias("last_seen"),
            F.timestamp_seconds("next_first").alias("resumed_at"),
            (F.col("next_first") - F.col("last")).alias("silent_seconds"),
        )

    def _watermark(self, activity: DataFrame) -> Column:
        return activity.agg(F.max("last") - self._delay_seconds).scalar()
