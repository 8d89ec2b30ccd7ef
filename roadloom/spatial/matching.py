"""Spatial joins that match incidents to bounding boxes and locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadloom.functions.geo import is_valid_position, grid_cell
from roadloom.functions.incidents import is_road_closure
from roadloom.functions.times import date_key, utc_date
from roadloom.incidents.snapshots import INCIDENT_KEY_COLUMNS, aggregate_by_incident
from roadloom.lake.cities import city_or_unknown
from roadloom.operators.proximity import (
    as_sites,
    join_containing_boxes,
    join_within,
    with_nearest_site,
)
from roadloom.warehouse.locations import CATCHMENT_RADIUS_M, get_current_sites

NEARBY_RADIUS_M = 1000


def find_containing_boxes(sightings: DataFrame, boxes: DataFrame) -> DataFrame:
    """Match each incident to every bounding box that contains it, and flag whether that box ever reported it."""
    reports = sightings.select(
        *INCIDENT_KEY_COLUMNS, F.col("bbox_name").alias("reporter")
    ).distinct()
    return (
        join_containing_boxes(reports, boxes)
        .groupBy(*INCIDENT_KEY_COLUMNS, "bbox_name", city_or_unknown().alias("city"))
        .agg(
            F.bool_or(F.col("reporter") == F.col("bbox_name")).alias("reported_by_box")
        )
    )


def compute_box_coverage(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Count each city's monitored points that fall in no bounding box (so incidents go unreported) or in several."""
    matches = join_containing_boxes(
        points.select("location_name", "lat", "lon"), boxes.drop("city")
    )
    return (
        points.join(
            matches.groupBy("location_name").agg(F.count("*").alias("boxes")),
            "location_name",
            "left",
        )
        .fillna({"boxes": 0})
        .groupBy(city_or_unknown().alias("city"))
        .agg(
            F.count("*").alias("points"),
            F.count_if(F.col("boxes") == 0).alias("uncovered_points"),
            F.count_if(F.col("boxes") > 1).alias("overlapped_points"),
            F.avg("boxes").alias("avg_boxes"),
        )
    )


def find_locations_within(
    sightings: DataFrame, versions: DataFrame, radius_m: float = NEARBY_RADIUS_M
) -> DataFrame:
    """Match each incident to every current location within `radius_m`."""
    pairs = join_within(
        sightings.select(*INCIDENT_KEY_COLUMNS).distinct(),
        get_current_sites(versions),
        radius_m,
    )
    return pairs.select(
        *INCIDENT_KEY_COLUMNS, "location_key", "location_sk", "distance_m"
    )


def find_nearest_locations(
    sightings: DataFrame, versions: DataFrame, radius_m: float = CATCHMENT_RADIUS_M
) -> DataFrame:
    """Match each incident to its nearest current location within `radius_m`, if any, breaking ties by lowest key."""
    incidents = aggregate_by_incident(sightings).select(
        *INCIDENT_KEY_COLUMNS, "sightings"
    )
    with_location = with_nearest_site(incidents, get_current_sites(versions), radius_m)
    return with_location.select(
        *INCIDENT_KEY_COLUMNS, "location_key", "location_sk", "distance_m", "sightings"
    )


def daily_incidents_by_location(
    sightings: DataFrame, versions: DataFrame, radius_m: float = CATCHMENT_RADIUS_M
) -> DataFrame:
    """Aggregate incidents and delay by day and nearest location. Unmatched incidents are grouped under a null key."""
    incident_days = sightings.groupBy(
        *INCIDENT_KEY_COLUMNS, date_key(utc_date()).alias("date_key")
    ).agg(
        F.count("*").alias("sightings"),
        F.max("delay_seconds").alias("peak_delay_seconds"),
    )
    return (
        with_nearest_site(incident_days, get_current_sites(versions), radius_m)
        .groupBy("date_key", "location_key")
        .agg(
            F.count("*").alias("incidents"),
            F.count_if(is_road_closure()).alias("closures"),
            F.sum("sightings").alias("sightings"),
            F.sum("peak_delay_seconds").alias("total_peak_delay_seconds"),
        )
    )


def find_blind_spots(
    sightings: DataFrame,
    points: DataFrame,
    radius_m: float = 500,
    cells_per_degree: int = 100,
) -> DataFrame:
    """Aggregate incidents with no monitored point within `radius_m` by grid cell, to show where new points would help most."""
    incidents = aggregate_by_incident(sightings.filter(is_valid_position())).select(
        "lat", "lon", "peak_delay_seconds"
    )
    cell_columns = grid_cell(cells_per_degree)
    covered_positions = join_within(
        sightings.select("lat", "lon").distinct(), as_sites(points).distinct(), radius_m
    )
    return (
        incidents.join(
            covered_positions.select("lat", "lon").distinct(),
            ["lat", "lon"],
            "left_anti",
        )
        .withColumns(cell_columns)
        .groupBy(*cell_columns)
        .agg(
            F.count("*").alias("unwatched_incidents"),
            F.sum("peak_delay_seconds").alias("total_peak_delay_seconds"),
            F.avg("lat").alias("center_lat"),
            F.avg("lon").alias("center_lon"),
        )
    )
