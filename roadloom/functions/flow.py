"""Row-level metrics and labels for traffic flow readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadloom.functions.common import (
    assign_band,
    lookup_label,
    round_half_away,
    round_quotient,
)

# Display names of the functional road classes.
ROAD_CLASS_LABELS = {
    "FRC0": "Motorway / Freeway",
    "FRC1": "Major Road",
    "FRC2": "Secondary Road",
    "FRC3": "Connecting Road",
    "FRC4": "Minor Road",
    "FRC5": "Local Road",
    "FRC6": "Private / Unpaved Road",
}
UNKNOWN_ROAD_CLASS = "Unknown"

# Lower bounds of the congestion levels (on the speed ratio) and of the confidence bands.
CONGESTION_LEVELS = {"free_flow": 0.95, "light": 0.75, "moderate": 0.5}
CONFIDENCE_BANDS = {"high": 0.8, "medium": 0.5}
HEAVY = "heavy"
ROAD_CLOSED = "road_closed"
LOW_CONFIDENCE = "low"

CONGESTION_THRESHOLD = CONGESTION_LEVELS["moderate"]
RECOVERY_THRESHOLD = CONGESTION_LEVELS["light"]


def speed_ratio(current_speed: Column, free_flow_speed: Column) -> Column:
    """Compute the speed ratio in the feed's format: an uncapped 32-bit float rounded to three decimals.

    Returns null if the free-flow speed is null or zero.
    """
    return round_quotient(current_speed, free_flow_speed, 3).cast("float")


def ratio_or_free_flow() -> Column:
    """Return `congestion_ratio` as a double, defaulting to 1.0 (free flow) when null."""
    return F.coalesce(F.col("congestion_ratio").cast("double"), F.lit(1.0))


def speed_drop_pct() -> Column:
    """Return the percentage drop from free-flow speed, or null unless the free-flow speed is positive."""
    free_flow_speed = F.col("free_flow_speed_kmh").cast("long")
    return F.when(
        free_flow_speed > 0,
        round_quotient(
            (free_flow_speed - F.col("current_speed_kmh")) * 100, free_flow_speed, 2
        ),
    )


def delay_seconds() -> Column:
    """Return current minus free-flow travel time, which is negative when traffic is faster than free flow."""
    return F.col("current_travel_time").cast("long") - F.col("free_flow_travel_time")


def severity_score(ratio: Column) -> Column:
    """Convert a speed ratio to a severity score: 0 at free flow and 100 at a standstill."""
    return round_half_away((1 - ratio) * 100, 2)


def congestion_level(ratio: Column, road_closed: Column) -> Column:
    """Classify a reading into one of five congestion levels.

    A 32-bit ratio of 0.95 widens to just under 0.95, so it is classified as `light`.
    """
    return F.when(road_closed, ROAD_CLOSED).otherwise(
        assign_band(ratio, CONGESTION_LEVELS, HEAVY)
    )


def confidence_band(confidence: Column) -> Column:
    """Classify a confidence score as `high`, `medium` or `low`."""
    return assign_band(confidence.cast("double"), CONFIDENCE_BANDS, LOW_CONFIDENCE)


def road_class_label(frc: Column | str = "frc") -> Column:
    """Return the display name for a road class code."""
    return lookup_label(frc, ROAD_CLASS_LABELS, UNKNOWN_ROAD_CLASS)


def reading_position() -> dict[str, Column]:
    """Return the road segment's `lat` and `lon`, each falling back to the query coordinate when null."""
    return {
        axis: F.coalesce(f"segment_{axis}", f"query_{axis}") for axis in ("lat", "lon")
    }


def has_speeds() -> Column:
    """Check for a positive free-flow speed, which excludes zero-filled readings from empty API responses."""
    return F.col("free_flow_speed_kmh") > 0


def is_congested(ratio_col: str = "avg_congestion_ratio") -> Column:
    """Check whether traffic is moving at less than half its free-flow speed."""
    return F.col(ratio_col) < CONGESTION_THRESHOLD
