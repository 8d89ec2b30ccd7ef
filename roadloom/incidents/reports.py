"""Incident reports. Each aggregates sightings into incidents before counting, joining or ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadloom.functions.common import descending
from roadloom.functions.geo import is_valid_position, grid_cell
from roadloom.functions.incidents import (
    is_active,
    is_road_closure,
    magnitude_label,
    split_road_numbers,
)
from roadloom.functions.times import (
    SLOT_MINUTES,
    SLOT_MS,
    event_time,
    parse_iso_timestamp,
    slot_from_millis,
    slot_start,
    utc_date,
)
from roadloom.incidents.snapshots import (
    INCIDENT_KEY_COLUMNS,
    aggregate_by_incident,
    latest_sighting,
    build_lifecycles,
    latest_slot,
)
from roadloom.lake.cities import with_city
from roadloom.operators.joins import join_lookup
from roadloom.operators.percentiles import (
    interpolated_percentile,
    with_cumulative_counts,
)
from roadloom.warehouse.categories import by_category

HEATMAP_ZOOMS = (10, 100, 1000)

# Theta sketches retain 2^14 hashes: counts are exact up to that size, with about 0.8% relative error above it.
_SKETCH_LOG_SIZE = 14


def get_active_incidents(sightings: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the incidents that are active in the latest 15-minute slot, with their severity."""
    # Comparing the column directly with the subquery lets the scan skip older data.
    latest_slot_start = sightings.agg(
        slot_from_millis(F.max("ingested_at")) * SLOT_MS
    ).scalar()
    active = (
        sightings.filter(F.col("ingested_at") >= latest_slot_start)
        .filter(
            is_active(
                event_time(),
                parse_iso_timestamp("start_time"),
                parse_iso_timestamp("end_time"),
            )
        )
        .groupBy(*INCIDENT_KEY_COLUMNS)
        .agg(latest_sighting().alias("latest"))
    )
    return join_lookup(
        active, by_category(categories, "severity_level"), "category"
    ).select(
        *INCIDENT_KEY_COLUMNS,
        slot_start(slot_from_millis("latest.ingested_at")).alias("slot_start"),
        *(
            f"latest.{name}"
            for name in ("bbox_name", "magnitude", "delay_seconds", "length_meters")
        ),
        "severity_level",
        is_road_closure().alias("is_road_closure"),
    )


def summarize_by_category_and_magnitude(
    sightings: DataFrame, categories: DataFrame
) -> DataFrame:
    """Summarize sighting counts, incident counts, delay and length by category and magnitude."""
    aggregations = {
        "sightings": F.count("*"),
        "incidents": F.count_distinct(F.struct(*INCIDENT_KEY_COLUMNS)),
        "avg_delay_seconds": F.avg("delay_seconds"),
        "max_delay_seconds": F.max("delay_seconds"),
        "avg_length_meters": F.avg("length_meters"),
    }
    return (
        sightings.groupBy("category", magnitude_label().alias("magnitude_label"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .join(
            by_category(categories, "category_group", "severity_level"),
            "category",
            "left",
        )
        .select(
            "category",
            "magnitude_label",
            "category_group",
            "severity_level",
            *aggregations,
        )
    )


def compute_clearance_times(sightings: DataFrame) -> DataFrame:
    """Compute observed incident durations per category. Ongoing incidents are counted but excluded from durations."""
    minutes, count = F.col("minutes"), F.col("count")
    histogram = (
        build_lifecycles(sightings)
        .withColumn(
            "minutes", F.when(~F.col("is_ongoing"), F.col("slots_seen") * SLOT_MINUTES)
        )
        .groupBy("category", "minutes")
        .count()
        .withColumn("cleared", F.when(minutes.isNull(), 0).otherwise(count))
    )
    cleared_count = F.sum("cleared")
    return (
        with_cumulative_counts(histogram, ["category"], "minutes", count="cleared")
        .groupBy("category")
        .agg(
            cleared_count.alias("cleared_incidents"),
            (F.sum(count) - cleared_count).alias("ongoing_incidents"),
            F.try_divide(F.sum(minutes * count), cleared_count).alias("mean_minutes"),
            interpolated_percentile("minutes", 0.5).alias("median_minutes"),
            interpolated_percentile("minutes", 0.9).alias("p90_minutes"),
            F.try_divide(
                F.sum(F.when(minutes <= 60, count).otherwise(0)), cleared_count
            ).alias("within_hour_share"),
        )
    )


def compute_end_time_accuracy(sightings: DataFrame) -> DataFrame:
    """Measure how far cleared incidents overran their first announced end time, per category.

    Overrun is measured in whole 15-minute slots and is negative for an early end.
    An incident that ends within one slot of the announced time counts as on time.
    """
    overrun = F.col("overrun_minutes")
    count = F.col("count")
    announcement = F.when(F.isnotnull("end_at"), F.struct("ingested_at", "end_at"))
    histogram = (
        sightings.withColumn("end_at", F.unix_millis(parse_iso_timestamp("end_time")))
        .groupBy(*INCIDENT_KEY_COLUMNS)
        .agg(
            slot_from_millis(F.min(announcement)["end_at"]).alias("announced_slot"),
            slot_from_millis(F.max("ingested_at")).alias("last_slot"),
            (F.min("end_at") < F.max("end_at")).alias("was_revised"),
        )
        .filter(
            F.isnotnull("announced_slot")
            & (F.col("last_slot") < latest_slot(sightings))
        )
        .withColumn(
            "overrun_minutes",
            (F.col("last_slot") - F.col("announced_slot")) * SLOT_MINUTES,
        )
        .groupBy("category", overrun)
        .agg(F.count("*").alias("count"), F.count_if("was_revised").alias("revised"))
    )
    return (
        with_cumulative_counts(histogram, ["category"], "overrun_minutes")
        .groupBy("category")
        .agg(
            F.sum(count).alias("incidents"),
            F.sum("revised").alias("revised_incidents"),
            (
                F.sum(F.when(F.abs(overrun) <= SLOT_MINUTES, count).otherwise(0))
                / F.sum(count)
            ).alias("on_time_share"),
            interpolated_percentile("overrun_minutes", 0.5).alias(
                "median_overrun_minutes"
            ),
            interpolated_percentile("overrun_minutes", 0.9).alias(
                "p90_overrun_minutes"
            ),
        )
    )


def compute_road_impact(sightings: DataFrame) -> DataFrame:
    """Summarize incidents, closures and delay by road number. An incident on several roads counts once per road."""
    road_sightings = sightings.withColumn(
        "road_number", F.explode(split_road_numbers())
    )
    slot_counts = road_sightings.groupBy("road_number").agg(
        F.count_distinct(slot_from_millis()).alias("affected_slots")
    )
    return (
        road_sightings.groupBy("road_number", *INCIDENT_KEY_COLUMNS)
        .agg(F.max("delay_seconds").alias("peak_delay_seconds"))
        .groupBy("road_number")
        .agg(
            F.count("*").alias("incidents"),
            F.count_if(is_road_closure()).alias("closures"),
            F.sum("peak_delay_seconds").alias("total_peak_delay_seconds"),
        )
        .join(slot_counts, "road_number")
        .select(
            "road_number",
            "incidents",
            "closures",
            "affected_slots",
            "total_peak_delay_seconds",
        )
    )


def compute_box_redundancy(sightings: DataFrame) -> DataFrame:
    """Count the incidents exclusive to each bounding box. A box with none is redundant and wastes API calls."""
    incident_boxes = sightings.select(
        F.struct(*INCIDENT_KEY_COLUMNS).alias("incident"), "bbox_name"
    ).distinct()
    exclusive_counts = (
        incident_boxes.groupBy("incident")
        .agg(F.count("*").alias("boxes"), F.min("bbox_name").alias("bbox_name"))
        .filter(F.col("boxes") == 1)
        .groupBy("bbox_name")
        .agg(F.count("*").alias("exclusive_incidents"))
    )
    return (
        incident_boxes.groupBy("bbox_name")
        .agg(F.count("*").alias("incidents"))
        .join(exclusive_counts, "bbox_name", "left")
        .fillna({"exclusive_incidents": 0})
        .withColumn(
            "redundant_share", 1 - F.col("exclusive_incidents") / F.col("incidents")
        )
    )


def build_heatmap(
    sightings: DataFrame, resolutions: Sequence[int] = HEATMAP_ZOOMS
) -> DataFrame:
    """Aggregate incidents by grid cell at each of the given `resolutions`, in cells per degree."""
    resolution = F.col("cells_per_degree")
    cell_columns = grid_cell(resolution)
    aggregations = {
        "incidents": F.count("*"),
        "incident_slots": F.sum("slots_seen"),
        "total_peak_delay_seconds": F.sum("peak_delay_seconds"),
    }
    return (
        aggregate_by_incident(sightings.filter(is_valid_position()))
        .withColumn("cells_per_degree", F.explode(F.lit(list(resolutions))))
        .withColumns(cell_columns)
        .groupBy(resolution, *cell_columns, "category")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .groupBy(resolution, *cell_columns)
        .agg(
            *(F.sum(name).alias(name) for name in aggregations),
            F.min(F.struct(descending("incidents"), "category"))["category"].alias(
                "top_category"
            ),
        )
    )


def estimate_distinct_incidents(sightings: DataFrame, boxes: DataFrame) -> DataFrame:
    """Estimate distinct incidents per city and day, plus a total per city (null `event_date`).

    Shuffles bounded-size theta sketches instead of incidents, and merges the daily sketches for
    the total. A theta sketch depends only on the set of input values, so duplicates do not affect it.
    """
    # `xxhash64` skips nulls, so also hash a null indicator for each key column.
    key_hash = F.xxhash64(
        *INCIDENT_KEY_COLUMNS, *(F.isnull(name) for name in INCIDENT_KEY_COLUMNS)
    )
    daily_sketches = (
        with_city(sightings, boxes, "bbox_name")
        .groupBy("city", utc_date().alias("event_date"))
        .agg(
            F.count("*").alias("sightings"),
            F.theta_sketch_agg(key_hash, _SKETCH_LOG_SIZE).alias("sketch"),
        )
    )
    return daily_sketches.groupingSets(
        [["city", "event_date"], ["city"]], "city", "event_date"
    ).agg(
        F.sum("sightings").alias("sightings"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_LOG_SIZE)).alias(
            "approx_incidents"
        ),
    )
