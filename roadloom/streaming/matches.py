"""Watermarked stream-stream join of congested readings with nearby incidents.

The join key is a grid cell, a time bucket and a salt, which spreads the state for a busy junction across several
tasks. Joins have no map-side aggregation, so each task collapses duplicate rows into counts before the shuffle.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadloom.functions.flow import is_congested, reading_position
from roadloom.functions.geo import is_valid_position
from roadloom.functions.times import SLOT_MS
from roadloom.operators.proximity import as_sites, join_within
from roadloom.schemas import build_schema
from roadloom.streaming.runner import WATERMARK

_READING_COLUMNS = ["location_name", "reading_at", "current_speed_kmh"]
_SIGHTING_COLUMNS = ["bbox_name", "sighted_at", "category", "delay_seconds"]

# Join key width as a multiple of the distance and time tolerances. Each reading is replicated to about three keys.
_KEY_WIDTH = 4


def incident_matches(
    readings: DataFrame,
    sightings: DataFrame,
    radius_m: float = 500,
    tolerance_ms: int = SLOT_MS,
    watermark: str = WATERMARK,
    salts: int = 4,
) -> DataFrame:
    """Join congested readings to sightings within `radius_m` and `tolerance_ms`.

    Each output row represents `copies` identical pairs and is emitted as soon as both sides have arrived.
    A row is evicted from state once the watermark, which follows the slower stream, passes its join time range.
    """

    def time_bucket(epoch_ms: Column) -> Column:
        return F.floor(epoch_ms / max(_KEY_WIDTH * tolerance_ms, 1))

    reading_at = F.col("reading_at")
    sighted_at = F.col("sighted_at")
    slow_readings = readings.filter(is_congested("congestion_ratio")).withColumns(
        reading_position()
    )
    slow_readings = as_sites(
        _deduplicate_with_counts(
            slow_readings.withColumnRenamed("ingested_at", "reading_at"),
            _READING_COLUMNS,
        ),
        *_READING_COLUMNS,
        F.col("copies").alias("reading_copies"),
        F.timestamp_millis(reading_at).alias("reading_time"),
        F.pmod(F.xxhash64(*_READING_COLUMNS), F.lit(salts)).cast("int").alias("salt"),
        F.explode(
            F.sequence(
                time_bucket(reading_at - tolerance_ms),
                time_bucket(reading_at + tolerance_ms),
            )
        ).alias("period"),
    )
    salted_sightings = (
        _deduplicate_with_counts(
            sightings.withColumnRenamed("ingested_at", "sighted_at"), _SIGHTING_COLUMNS
        )
        .withColumns(
            {
                "sighting_time": F.timestamp_millis(sighted_at),
                "period": time_bucket(sighted_at),
            }
        )
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    )
    tolerance = F.expr(f"INTERVAL {tolerance_ms} MILLISECONDS")
    reading_time = F.col("reading_time")
    pairs = join_within(
        salted_sightings.withWatermark("sighting_time", watermark),
        slow_readings.withWatermark("reading_time", watermark),
        radius_m,
        on=["period", "salt"],
        where=F.col("sighting_time").between(
            reading_time - tolerance, reading_time + tolerance
        ),
        cell_radii=_KEY_WIDTH,
    )
    pair_count = (F.col("copies") * F.col("reading_copies")).alias("copies")
    return pairs.select(*_READING_COLUMNS, *_SIGHTING_COLUMNS, "distance_m", pair_count)


def _deduplicate_with_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop invalid positions and statelessly deduplicate each Arrow batch, recording row counts in `copies`."""

    def count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.rename_columns({"count_all": "copies"}).to_batches()

    valid_df = df.filter(is_valid_position()).select(*columns, "lat", "lon")
    return valid_df.mapInArrow(
        count_duplicates, build_schema(valid_df.schema, copies="bigint?")
    )
