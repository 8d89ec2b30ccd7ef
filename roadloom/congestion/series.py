"""Time-series analysis per location.

A location has at most 96 windows a day regardless of polling frequency, so its windows are sorted in a single
partition. Its poll count is unbounded, so polls go through `operators.runs`, which sorts them in blocks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadloom.functions.flow import has_speeds, is_congested
from roadloom.functions.times import (
    MINUTE_MS,
    POLL_BLOCK_MS,
    SLOT_MINUTES,
    SLOTS_PER_DAY,
    date_from_timestamp,
    slot_from_timestamp,
    slot_start,
)
from roadloom.lake.flow import flow_windows
from roadloom.operators.runs import find_runs

SLOTS_PER_WEEK = 7 * SLOTS_PER_DAY


def find_congestion_episodes(windows: DataFrame) -> DataFrame:
    """Find runs of consecutive congested 15-minute windows per location, with their duration and worst window."""
    # Gaps and islands: slot minus row number is constant across consecutive windows.
    episode_id = slot_from_timestamp() - F.row_number().over(
        Window.partitionBy("location_name").orderBy("window_start")
    )
    return (
        windows.filter(is_congested())
        .withColumn("episode", episode_id)
        .groupBy("location_name", "episode")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("window_end").alias("episode_end"),
            (F.count("*") * SLOT_MINUTES).alias("duration_minutes"),
            F.sum("sample_count").alias("sample_count"),
            F.min("avg_congestion_ratio").alias("lowest_ratio"),
            F.min(F.struct("avg_congestion_ratio", "window_start"))[
                "window_start"
            ].alias("worst_window_start"),
        )
        .drop("episode")
    )


def compare_week_over_week(windows: DataFrame) -> DataFrame:
    """Compare each location's daily congestion with a week earlier, using only slots observed on both days."""
    slot = slot_from_timestamp()
    # Order by slot of week, then time, so lag() returns the same slot from the most recent earlier week with data.
    slot_of_week_spec = Window.partitionBy("location_name").orderBy(
        F.pmod(slot, F.lit(SLOTS_PER_WEEK)), slot
    )
    congested_now = is_congested()
    congested_before = is_congested("earlier_ratio")
    ratio_now = F.avg("avg_congestion_ratio")
    ratio_before = F.avg("earlier_ratio")
    return (
        windows.withColumns(
            {
                "earlier_ratio": F.lag("avg_congestion_ratio").over(slot_of_week_spec),
                "earlier_start": F.lag("window_start").over(slot_of_week_spec),
            }
        )
        .filter(slot - slot_from_timestamp("earlier_start") == SLOTS_PER_WEEK)
        .groupBy("location_name", date_from_timestamp().alias("event_date"))
        .agg(
            F.count("*").alias("matched_windows"),
            ratio_now.alias("ratio_now"),
            ratio_before.alias("ratio_before"),
            F.try_divide(ratio_now, ratio_before).alias("ratio_index"),
            F.count_if(congested_now & ~congested_before).alias("newly_congested"),
            F.count_if(congested_before & ~congested_now).alias("newly_clear"),
        )
    )


def fill_gaps(readings: DataFrame, max_gap_slots: int = 4) -> DataFrame:
    """Return 15-minute average speeds, linearly interpolating gaps of up to `max_gap_slots` slots."""
    window_spec = Window.partitionBy("location_name").orderBy("slot")
    slot = F.col("slot")
    speed = F.col("avg_speed_kmh")
    step = F.col("step")
    stride = F.col("stride")
    slots_to_fill = (
        F.when(stride - 1 <= max_gap_slots, stride - 1).otherwise(0).cast("int")
    )
    interpolated_speed = speed + (F.col("next_speed") - speed) * step / stride
    return (
        flow_windows(readings.filter(has_speeds()))
        .withColumn("slot", slot_from_timestamp())
        .withColumns(
            {
                "stride": F.lead(slot).over(window_spec) - slot,
                "next_speed": F.lead(speed).over(window_spec),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), slots_to_fill)))
        .select(
            "location_name",
            slot_start(slot + step).alias("window_start"),
            F.when(step == 0, speed).otherwise(interpolated_speed).alias("speed_kmh"),
            F.when(step == 0, F.col("sample_count")).otherwise(0).alias("sample_count"),
            (step > 0).alias("is_filled"),
        )
    )


def find_closure_periods(readings: DataFrame) -> DataFrame:
    """Derive each road's closure and reopening times from consecutive polls flagged as closed."""
    polls = readings.groupBy("location_name", "ingested_at").agg(
        F.bool_or("road_closed").alias("is_closed")
    )
    closure_runs = find_runs(
        polls,
        "location_name",
        "ingested_at",
        block_width=POLL_BLOCK_MS,
        alike=["is_closed"],
        keep=F.col("is_closed"),
    )
    return closure_runs.select(
        "location_name",
        F.col("first").alias("closed_at"),
        F.col("last").alias("last_closed_at"),
        F.col("next_first").alias("reopened_at"),
        F.col("length").alias("closed_polls"),
        ((F.col("next_first") - F.col("first")) / MINUTE_MS).alias("closed_minutes"),
    )


def find_frozen_runs(
    readings: DataFrame, min_polls: int = 6, max_gap_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Find runs of consecutive polls in which an open road reported identical values."""
    value_cols = ["current_speed_kmh", "current_travel_time", "confidence"]
    polls = (
        readings.filter(~F.col("road_closed"))
        .groupBy("location_name", "ingested_at")
        .agg(F.min(F.struct(*value_cols)).alias("least"))
        .select("location_name", "ingested_at", "least.*")
    )
    runs = find_runs(
        polls,
        "location_name",
        "ingested_at",
        block_width=POLL_BLOCK_MS,
        alike=value_cols,
        max_step=max_gap_ms,
        keep=F.col("length") >= min_polls,
    )
    return runs.selectExpr(
        "location_name",
        "first AS first_ingested_at",
        "last AS last_ingested_at",
        "length AS polls",
        *value_cols
    )
