"""Data quality checks for the location dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadloom.functions.geo import distance_m, is_valid_position
from roadloom.warehouse.locations import get_current_versions_by_name


def find_history_violations(versions: DataFrame) -> DataFrame:
    """Count SCD Type 2 history violations by location key and type. Keys with a valid history are omitted."""
    # Version numbers are small integers, which bounds the size of each window partition.
    version_window = Window.partitionBy("location_key").orderBy(
        "version_number", "location_sk"
    )
    valid_to = F.col("valid_to")
    next_from = F.col("next_from")
    current_count = F.count_if("is_current")
    violation_counts = {
        "no_current": (current_count == 0).cast("long"),
        "many_current": F.when(current_count > 1, current_count),
        "version_gap": F.count_if(
            F.col("version_number") != F.col("previous_version") + 1
        ),
        "empty_range": F.count_if(valid_to <= F.col("valid_from")),
        "overlap": F.count_if(
            next_from.isNotNull() & (valid_to.isNull() | (valid_to > next_from))
        ),
        "date_gap": F.count_if(valid_to < next_from),
        "flag_mismatch": F.count_if(F.col("is_current") == valid_to.isNotNull()),
    }
    adjacent_version_columns = {
        "previous_version": F.coalesce(
            F.lag("version_number").over(version_window), F.lit(0)
        ),
        "next_from": F.lead("valid_from").over(version_window),
    }
    return (
        versions.withColumns(adjacent_version_columns)
        .groupBy("location_key")
        .agg(*(count.alias(violation) for violation, count in violation_counts.items()))
        .unpivot("location_key", list(violation_counts), "fault", "occurrences")
        .filter(F.col("occurrences") > 0)
    )


def detect_configuration_drift(
    points: DataFrame, versions: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compare locations across the poller config, dimension and feed, with the config-to-dimension distance."""
    configured = points.select(
        "location_name", "lat", "lon", F.lit(True).alias("is_configured")
    )
    current_versions = get_current_versions_by_name(versions, "lat", "lon").selectExpr(
        "location_name",
        "lat AS version_lat",
        "lon AS version_lon",
        "true AS has_current_version",
    )
    reading_stats = readings.groupBy("location_name").agg(
        F.count("*").alias("readings"), F.max("ingested_at").alias("last_ingested_at")
    )
    has_valid_positions = is_valid_position() & is_valid_position(
        "version_lat", "version_lon"
    )
    offset = F.when(
        has_valid_positions, distance_m("lat", "lon", "version_lat", "version_lon")
    ).alias("offset_m")
    return (
        configured.join(current_versions, "location_name", "full")
        .join(reading_stats, "location_name", "full")
        .fillna({"is_configured": False, "has_current_version": False, "readings": 0})
        .select(
            "location_name",
            "is_configured",
            "has_current_version",
            "readings",
            "last_ingested_at",
            offset,
        )
    )
