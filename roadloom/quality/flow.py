"""Data quality checks for the flow feed and its downstream layers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadloom.functions import times
from roadloom.functions.common import inner_gap_lengths, count_set_bits
from roadloom.functions.flow import CONFIDENCE_BANDS, has_speeds
from roadloom.lake.flow import final_watermark
from roadloom.operators.joins import join_lookup
from roadloom.operators.numbering import with_preceding_max
from roadloom.quality.keys import validate_windows
from roadloom.warehouse.calendar import Calendar
from roadloom.warehouse.constraints import is_valid_row
from roadloom.warehouse.locations import get_current_versions_by_name

PLAUSIBLE_SPEEDS_KMH = (0, 250)
CANDIDATE_DELAYS_MINUTES = (times.WATERMARK_MINUTES, 15, 60, 1440)


def profile_feed(readings: DataFrame) -> DataFrame:
    """Count duplicates, suspect readings, late arrivals and missed polls per location and day."""
    deadline_us = (
        F.col("ingested_at") + times.WATERMARK_MINUTES * times.MINUTE_MS
    ) * 1000
    checks = {
        "no_free_flow": ~has_speeds(),
        "no_geometry": F.isnull("segment_lat") | F.isnull("segment_lon"),
        "low_confidence": F.col("confidence") < CONFIDENCE_BANDS["medium"],
        "implausible_speed": ~F.col("current_speed_kmh").between(*PLAUSIBLE_SPEEDS_KMH),
        "late_arrivals": F.unix_micros("broker_time") > deadline_us,
    }
    covered_slots = count_set_bits(F.col("coverage"))
    return (
        readings.groupBy("location_name", "ingested_at")
        .agg(
            F.count("*").alias("readings"),
            *(F.count_if(failed).alias(name) for name, failed in checks.items()),
        )
        .groupBy("location_name", times.utc_date().alias("event_date"))
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("readings") - F.count("*")).alias("repeated_polls"),
            *(F.sum(name).alias(name) for name in checks),
            times.day_coverage_bitmap().alias("coverage"),
        )
        .withColumns(
            {
                "covered_slots": covered_slots,
                "missed_slots": F.length(F.btrim("coverage", F.lit("0")))
                - covered_slots,
                "longest_gap_slots": F.coalesce(
                    F.array_max(inner_gap_lengths(F.col("coverage"))), F.lit(0)
                ).cast("long"),
            }
        )
        .drop("coverage")
    )


def reconcile_layers(
    readings: DataFrame, location_versions: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Reconcile daily Bronze row counts against the readings in open, rejected and Gold windows."""
    is_closed = F.col("is_closed")
    in_gold = is_closed & is_valid_row()

    def sum_samples_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("sample_count")).otherwise(0))

    locations = get_current_versions_by_name(
        location_versions, "location_sk"
    ).withColumnRenamed("location_name", "source_name")
    return (
        join_lookup(
            validate_windows(readings, calendar),
            locations,
            "source_name",
            has_busy_keys=False,
        )
        .withColumn("is_closed", F.col("window_end_utc") <= final_watermark(readings))
        .groupBy(times.date_from_timestamp("window_start_utc").alias("event_date"))
        .agg(
            F.sum("sample_count").alias("bronze_rows"),
            F.count_if(is_closed).alias("silver_windows"),
            F.count_if(in_gold).alias("gold_windows"),
            F.count_if(in_gold & F.isnull("location_sk")).alias("unlocated_windows"),
            sum_samples_if(~is_closed).alias("open_samples"),
            sum_samples_if(is_closed & ~is_valid_row()).alias("rejected_samples"),
            sum_samples_if(in_gold).alias("gold_samples"),
        )
    )


def simulate_watermark_drops(
    readings: DataFrame, delays_minutes: Sequence[int] = CANDIDATE_DELAYS_MINUTES
) -> DataFrame:
    """Count the late readings a stream with 15-minute micro-batches would drop, per day and watermark delay."""
    batched = readings.withColumn("batch", times.slot_from_timestamp("broker_time"))
    max_event_times = batched.groupBy("batch").agg(F.max("ingested_at").alias("newest"))
    batches = with_preceding_max(
        max_event_times, "newest_before", "newest", order_by="batch"
    )
    lateness_ms = F.col("newest_before") - (F.col("slot") + 1) * times.SLOT_MS
    drops_by_delay = [
        F.struct(
            F.lit(delay).alias("delay_minutes"),
            F.count_if(lateness_ms >= delay * times.MINUTE_MS).alias("lost"),
        )
        for delay in delays_minutes
    ]
    return (
        join_lookup(batched, batches, "batch")
        .withColumn("slot", times.slot_from_millis())
        .groupBy("location_name", "slot")
        .agg(F.count("*").alias("readings"), F.array(*drops_by_delay).alias("trials"))
        .select(
            times.date_from_timestamp(times.slot_start()).alias("event_date"),
            "readings",
            F.inline("trials"),
        )
        .groupBy("delay_minutes", "event_date")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("lost").alias("lost_readings"),
            F.count_if(F.col("lost") > 0).alias("damaged_windows"),
            F.count_if(F.col("lost") == F.col("readings")).alias("vanished_windows"),
        )
    )
