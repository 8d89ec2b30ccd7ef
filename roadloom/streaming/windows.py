"""Streaming transformations with Spark-managed state that is evicted as the watermark advances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadloom.functions.flow import ratio_or_free_flow, is_congested
from roadloom.functions.times import SLOT_MINUTES, event_time
from roadloom.incidents.snapshots import INCIDENT_KEY_COLUMNS
from roadloom.lake.cities import with_city
from roadloom.streaming.runner import WATERMARK


def _with_watermark(df: DataFrame, watermark: str) -> DataFrame:
    return df.withColumn("event_time", event_time()).withWatermark(
        "event_time", watermark
    )


def _with_normalized_position(sightings: DataFrame) -> DataFrame:
    """Normalize -0.0 coordinates to 0.0, because state keys are compared byte by byte."""
    return sightings.withColumns({name: F.col(name) + 0.0 for name in ("lat", "lon")})


def rolling_city_congestion(
    readings: DataFrame,
    points: DataFrame,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
    watermark: str = WATERMARK,
) -> DataFrame:
    """Aggregate readings per city over sliding windows. Each window is emitted once, when it closes."""
    aggregations = {
        "sample_count": F.count("*"),
        "slow_readings": F.count_if(is_congested("ratio")),
        "closed_readings": F.count_if("road_closed"),
        "avg_speed_kmh": F.avg("current_speed_kmh"),
        "avg_congestion_ratio": F.avg("ratio"),
    }
    return (
        with_city(_with_watermark(readings, watermark), points)
        .withColumn("ratio", ratio_or_free_flow())
        .groupBy("city", F.window("event_time", window_duration, slide_duration))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .selectExpr(
            "city",
            "window.start AS window_start",
            "window.end AS window_end",
            *aggregations,
        )
    )


def first_sightings(sightings: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Deduplicate sightings per incident and 15-minute slot, emitting the first to arrive immediately.

    Streaming deduplication has no map-side aggregation, so rows are first deduplicated per input
    partition. A hot key then reaches its final task as at most one row per partition.
    """
    key_columns = [*INCIDENT_KEY_COLUMNS, "window"]
    value_columns = ["ingested_at", "bbox_name", "magnitude", "delay_seconds"]
    return (
        _with_watermark(_with_normalized_position(sightings), watermark)
        .select(
            *INCIDENT_KEY_COLUMNS,
            F.window("event_time", f"{SLOT_MINUTES} minutes"),
            *value_columns,
        )
        .withColumn("input_partition", F.spark_partition_id())
        .dropDuplicates([*key_columns, "input_partition"])
        .dropDuplicates(key_columns)
        .selectExpr(*INCIDENT_KEY_COLUMNS, "window.start AS slot_start", *value_columns)
    )


def incident_sessions(
    sightings: DataFrame, gap: str = "40 minutes", watermark: str = WATERMARK
) -> DataFrame:
    """Summarize each incident session after `gap` with no sightings. A later sighting starts a new session."""
    return (
        _with_watermark(_with_normalized_position(sightings), watermark)
        .groupBy(*INCIDENT_KEY_COLUMNS, F.session_window("event_time", gap))
        .agg(
            event_time(F.min("ingested_at")).alias("first_seen"),
            event_time(F.max("ingested_at")).alias("last_seen"),
            F.count("*").alias("sightings"),
            F.max("delay_seconds").alias("peak_delay_seconds"),
            F.max("length_meters").alias("peak_length_meters"),
        )
        .drop("session_window")
    )
