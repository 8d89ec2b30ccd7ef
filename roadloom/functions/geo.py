"""Geospatial helpers for latitude and longitude columns, assuming a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadloom.functions.common import as_column

EARTH_RADIUS_M = 6_371_008.8
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def is_valid_position(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """Return true if `lat` is in [-90, 90] and `lon` is in [-180, 180], otherwise false or null."""
    return as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180)


def distance_m(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Compute the great-circle distance in metres between two positions using the haversine formula."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    lat_term = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    # For antipodal points, floating-point error can push the haversine just above 1, making the arcsine NaN.
    return 2 * EARTH_RADIUS_M * F.nanvl(F.asin(F.sqrt(haversine)), F.lit(math.pi / 2))


def grid_cell(cells_per_degree: Column | int) -> dict[str, Column]:
    """Map `lat` and `lon` to `cell_y` and `cell_x` indices on a regular latitude/longitude grid."""
    return {
        name: F.floor(F.col(axis) * cells_per_degree)
        for name, axis in (("cell_y", "lat"), ("cell_x", "lon"))
    }


def to_cartesian(
    lat: Column | str = "lat", lon: Column | str = "lon"
) -> dict[str, Column]:
    """Convert to Cartesian `x`, `y` and `z` in metres, avoiding discontinuities at the poles and antimeridian."""
    xy_radius = EARTH_RADIUS_M * F.cos(F.radians(lat))
    return {
        "x": xy_radius * F.cos(F.radians(lon)),
        "y": xy_radius * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_M * F.sin(F.radians(lat)),
    }


def chord_to_arc_m(chord_m: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance, both in metres."""
    return (
        2
        * EARTH_RADIUS_M
        * F.nanvl(F.asin(chord_m / (2 * EARTH_RADIUS_M)), F.lit(math.pi / 2))
    )


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a scalar great-circle distance to a chord length in metres. Inverse of `chord_to_arc_m`."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def point_geometry(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """Format a position as an EWKT point in SRID 4326, or return null unless both coordinates are finite."""
    lat, lon = as_column(lat), as_column(lon)
    is_finite = (F.abs(lat) < math.inf) & (F.abs(lon) < math.inf)
    # Adding 0.0 turns -0.0 into 0.0.
    return F.when(
        is_finite, F.format_string("SRID=4326;POINT(%.7f %.7f)", lon + 0.0, lat + 0.0)
    )
