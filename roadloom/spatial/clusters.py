"""Connected-component clustering for incident hotspots, traffic jams and moving incidents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadloom.functions.flow import is_congested
from roadloom.functions.geo import is_valid_position, grid_cell
from roadloom.functions.times import slot_from_timestamp, slot_from_millis, slot_start
from roadloom.incidents.snapshots import INCIDENT_KEY_COLUMNS
from roadloom.operators.clustering import cluster_events
from roadloom.operators.components import connected_components, node_id
from roadloom.sources.storage import materialize

# (y, x) offsets to four of a cell's eight neighbours; the other four are covered by symmetry.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))
_ROW_STRIDE = 2**32
_REGION_CELLS = 64


def find_hotspots(
    sightings: DataFrame, cells_per_degree: int = 200, min_incidents: int = 3
) -> DataFrame:
    """Find clusters of adjacent grid cells that each contain at least `min_incidents` incidents."""
    cell_columns = grid_cell(cells_per_degree)

    def node_id_at_offset(dy: int, dx: int) -> Column:
        return node_id((F.col("cell_y") + dy) * _ROW_STRIDE + F.col("cell_x") + dx)

    dense_cells = (
        sightings.filter(is_valid_position())
        .select(*INCIDENT_KEY_COLUMNS)
        .distinct()
        .withColumns(cell_columns)
        .groupBy(*cell_columns)
        .agg(
            F.count("*").alias("incidents"),
            F.sum("lat").alias("lat_total"),
            F.sum("lon").alias("lon_total"),
        )
        .filter(F.col("incidents") >= min_incidents)
        .withColumn("node", node_id_at_offset(0, 0))
    )
    dense_cells = materialize(dense_cells, "cells")
    edges = dense_cells.select(
        F.col("node").alias("src"),
        F.explode(
            F.array(
                *(node_id_at_offset(*offset) for offset in _FORWARD_NEIGHBOUR_OFFSETS)
            )
        ).alias("dst"),
        F.xxhash64(
            *(F.floor(F.col(axis) / _REGION_CELLS) for axis in cell_columns)
        ).alias("region"),
    ).join(dense_cells.selectExpr("node AS dst"), "dst", "left_semi")
    anchor = F.min(F.struct(*cell_columns))
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("hotspot"))
        .agg(
            anchor["cell_y"].alias("anchor_y"),
            anchor["cell_x"].alias("anchor_x"),
            F.count("*").alias("cells"),
            F.sum("incidents").alias("incidents"),
            (F.sum("lat_total") / F.sum("incidents")).alias("center_lat"),
            (F.sum("lon_total") / F.sum("incidents")).alias("center_lon"),
        )
        .drop("hotspot")
    )


def cluster_congestion(
    windows: DataFrame, points: DataFrame, radius_m: float = 1000
) -> DataFrame:
    """Cluster congested windows into traffic jams across nearby points and consecutive 15-minute slots."""
    # A point without a valid position has no neighbours, so isolate it with a grouping key based on its name.
    has_position = F.coalesce(is_valid_position(), F.lit(False))
    locations = points.select(
        "location_name",
        F.when(has_position, "")
        .otherwise(F.concat(F.lit("only "), "location_name"))
        .alias("realm"),
        *(
            F.when(has_position, F.col(axis)).otherwise(0.0).alias(axis)
            for axis in ("lat", "lon")
        ),
    )
    congested = windows.filter(is_congested()).select(
        "location_name", slot_from_timestamp().alias("slot"), "avg_congestion_ratio"
    )
    return (
        cluster_events(
            congested.join(locations, "location_name"),
            radius_m,
            max_slot_gap=1,
            by=["realm"],
        )
        .groupBy("cluster")
        .agg(
            F.min(F.struct("slot", "location_name"))["location_name"].alias(
                "origin_location"
            ),
            slot_start(F.min("slot")).alias("jam_start"),
            slot_start(F.max("slot") + 1).alias("jam_end"),
            F.count("*").alias("window_count"),
            F.count_distinct("location_name").alias("locations"),
            F.min("avg_congestion_ratio").alias("lowest_ratio"),
        )
        .drop("cluster")
    )


def build_incident_tracks(
    sightings: DataFrame, radius_m: float = 200, max_slot_gap: int = 2
) -> DataFrame:
    """Track incidents as their midpoints move by clustering same-category sightings in space and time."""
    events = (
        sightings.filter(is_valid_position())
        .groupBy("category", "lat", "lon", slot_from_millis().alias("slot"))
        .agg(
            F.count("*").alias("sightings"),
            F.max("delay_seconds").alias("peak_delay_seconds"),
        )
    )
    first_event = F.min(F.struct("slot", "lat", "lon"))
    return (
        cluster_events(events, radius_m, max_slot_gap, by=["category"])
        .groupBy("cluster", "category")
        .agg(
            slot_start(first_event["slot"]).alias("first_slot"),
            first_event["lat"].alias("first_lat"),
            first_event["lon"].alias("first_lon"),
            slot_start(F.max("slot")).alias("last_slot"),
            F.count_distinct("lat", "lon").alias("positions"),
            F.sum("sightings").alias("sightings"),
            F.max("peak_delay_seconds").alias("peak_delay_seconds"),
        )
        .drop("cluster")
    )
