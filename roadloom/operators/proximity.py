"""Spatial joins implemented as equi-joins on grid cells.

No join hints are used: Spark broadcasts a side that is small enough, and otherwise adaptive query
execution splits skewed cells.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadloom.functions.geo import (
    METRES_PER_DEGREE,
    arc_to_chord_m,
    distance_m,
    to_cartesian,
    is_valid_position,
)
from roadloom.operators.joins import join_lookup

CELL_COLUMNS = ("_band", "_column")

_SITE_COLUMNS = ("site_lat", "site_lon")

# Added to the search radius so that rounding at a cell boundary cannot drop a match.
MARGIN_M = 0.001

# The finest bounding box grid has cells of 2^-12 degrees, about 27 m. Coordinates are clamped to +/-2^9 degrees.
_FINEST_LEVEL = -12
_COORDINATE_LIMIT = 512.0


@dataclass(frozen=True)
class Grid:
    """A spatial grid of latitude bands `side_m` high, each divided into cells of about the same width."""

    side_m: float

    @property
    def _degrees(self) -> float:
        return self.side_m / METRES_PER_DEGREE

    def _columns(self) -> Column:
        poleward_edge = F.least(
            (F.abs(F.col("_band") + 0.5) + 0.5) * self._degrees, F.lit(90.0)
        )
        return F.greatest(
            F.floor(F.cos(F.radians(poleward_edge)) * (360 / self._degrees)), F.lit(1)
        )

    def place(self, df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
        """Add the `CELL_COLUMNS` for each row's position; they are null if the position is invalid."""
        num_columns = self._columns()
        banded = df.withColumn(
            "_band",
            F.when(is_valid_position(lat, lon), F.floor(F.col(lat) / self._degrees)),
        )
        column_index = F.pmod(F.floor(F.col(lon) / 360 * num_columns), num_columns)
        return banded.withColumn(
            "_column", F.when(F.col("_band").isNotNull(), column_index)
        )

    def cover(
        self,
        df: DataFrame,
        radius_m: Column | float,
        lat: str = "lat",
        lon: str = "lon",
    ) -> DataFrame:
        """Explode each row with a valid position into one row per cell that may be within `radius_m` of it."""
        radius_deg = F.lit((radius_m + MARGIN_M) / METRES_PER_DEGREE)
        bands = F.sequence(
            F.floor((F.col(lat) - radius_deg) / self._degrees),
            F.floor((F.col(lat) + radius_deg) / self._degrees),
        )
        # The search area spans asin(sin r / cos lat) of longitude each way, or all longitudes if it contains a pole.
        sine = F.least(F.sin(F.radians(radius_deg)) / F.cos(F.radians(lat)), F.lit(1.0))
        half_width_turns = F.when(
            F.abs(lat) + radius_deg < 90, F.asin(sine) / math.tau
        ).otherwise(0.5)
        num_columns = F.col("_columns")
        west = F.floor((F.col(lon) / 360 - F.col("_turns")) * num_columns)
        east = F.least(
            F.floor((F.col(lon) / 360 + F.col("_turns")) * num_columns),
            west + num_columns - 1,
        )
        return (
            df.filter(is_valid_position(lat, lon))
            .select(
                "*", half_width_turns.alias("_turns"), F.explode(bands).alias("_band")
            )
            .withColumn("_columns", self._columns())
            .withColumn("_column", F.explode(F.sequence(west, east)))
            .withColumn("_column", F.pmod("_column", num_columns))
            .drop("_turns", "_columns")
        )


def join_within(
    df: DataFrame,
    sites: DataFrame,
    radius_m: float,
    *,
    on: Sequence[str] = (),
    where: Column | None = None,
    cell_radii: float = 2,
) -> DataFrame:
    """Join `df` (`lat`, `lon`) to the `sites` (`site_lat`, `site_lon`) within `radius_m`.

    Each pair is returned once, at any latitude and across the antimeridian, with its great-circle
    `distance_m` and straight-line `chord_m`, which has the same sort order and is much cheaper to compute.
    `on` lists additional join keys and `where` is an additional join condition.

    Either side may be a stream. `sites` should be the smaller side: with cells `cell_radii` radii wide, each site
    is replicated (1 + 2 / `cell_radii`)^2 times. Wider cells mean less replication but more distance checks.
    """
    grid = Grid(cell_radii * max(radius_m, 1.0))
    site_keys = {key: f"_site_{key}" for key in (*CELL_COLUMNS, *on)}
    condition = F.lit(True) if where is None else where
    for key, site_key in site_keys.items():
        condition &= F.col(key) == F.col(site_key)

    # Compute the trigonometry once per row. Only pairs at the radius boundary need a great-circle check.
    row_axes = {f"_{name}": axis for name, axis in to_cartesian().items()}
    site_axes = {
        f"_site_{name}": axis
        for name, axis in to_cartesian("site_lat", "site_lon").items()
    }
    dx, dy, dz = (
        F.col(row_axis) - F.col(site_axis)
        for row_axis, site_axis in zip(row_axes, site_axes)
    )
    chord = F.sqrt(dx * dx + dy * dy + dz * dz)
    distance = distance_m("lat", "lon", *_SITE_COLUMNS)
    max_chord = arc_to_chord_m(radius_m)
    condition &= (chord <= max_chord + MARGIN_M) & (
        (chord < max_chord - MARGIN_M) | (distance <= radius_m)
    )

    site_cells = grid.cover(
        sites.withColumns(site_axes), radius_m, *_SITE_COLUMNS
    ).withColumnsRenamed(site_keys)
    return (
        grid.place(df.withColumns(row_axes))
        .join(site_cells, condition)
        .withColumns({"distance_m": distance, "chord_m": chord})
        .drop(*CELL_COLUMNS, *site_keys.values(), *row_axes, *site_axes)
    )


def with_nearest_site(
    df: DataFrame, sites: DataFrame, radius_m: float, has_busy_keys: bool = False
) -> DataFrame:
    """Add the columns of the nearest site within `radius_m`, and `distance_m`; all null if there is none.

    Ties go to the site whose columns sort first. Both sides are deduplicated by position before distances
    are compared. Set `has_busy_keys` to handle skew when `df` has not been pre-aggregated, as in
    `joins.join_lookup`.
    """
    attribute_cols = [name for name in sites.columns if name not in _SITE_COLUMNS]
    unique_sites = sites.groupBy(*_SITE_COLUMNS).agg(
        F.min(F.struct(*attribute_cols)).alias("site")
    )
    nearest = (
        join_within(df.select("lat", "lon").distinct(), unique_sites, radius_m)
        .groupBy("lat", "lon")
        .agg(F.min(F.struct("distance_m", "site")).alias("nearest"))
        .select(
            F.struct("lat", "lon").alias("_position"),
            "nearest.site.*",
            "nearest.distance_m",
        )
    )
    joined = join_lookup(
        df.withColumn("_position", F.struct("lat", "lon")),
        nearest,
        "_position",
        has_busy_keys,
    )
    return joined.select(*df.columns, *attribute_cols, "distance_m")


def as_sites(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` and alias `lat` and `lon` for use as the `sites` argument of `join_within`."""
    return df.select(
        *columns, F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon")
    )


def join_containing_boxes(df: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each row (`lat`, `lon`) to every bounding box (`min_lat` ... `max_lon`) containing it, bounds inclusive.

    Box sizes vary too much for a single grid. Each box is indexed on the power-of-two grid where it spans
    at most three cells per axis, and each row probes one cell at every grid level in use.
    """

    def clamp(name: str) -> Column:
        return F.greatest(
            F.least(F.col(name), F.lit(_COORDINATE_LIMIT)), F.lit(-_COORDINATE_LIMIT)
        )

    def cell_index(name: str) -> Column:
        return F.floor(clamp(name) / F.pow(2.0, "_level"))

    extent = F.greatest(
        clamp("max_lat") - clamp("min_lat"), clamp("max_lon") - clamp("min_lon")
    )
    level = F.ceil(F.log2(F.greatest(extent / 2, F.lit(2.0**_FINEST_LEVEL)))).cast(
        "int"
    )
    is_valid_box = (F.col("min_lat") <= F.col("max_lat")) & (
        F.col("min_lon") <= F.col("max_lon")
    )
    valid_boxes = boxes.filter(is_valid_box).withColumn("_level", level)
    # There are at most 22 levels.
    levels = valid_boxes.agg(F.collect_set("_level")).scalar()

    box_cells = valid_boxes.withColumn(
        "_y", F.explode(F.sequence(cell_index("min_lat"), cell_index("max_lat")))
    ).withColumn(
        "_x", F.explode(F.sequence(cell_index("min_lon"), cell_index("max_lon")))
    )
    row_cells = (
        df.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .withColumn("_level", levels)
        .withColumn("_level", F.explode("_level"))
        .withColumns({"_y": cell_index("lat"), "_x": cell_index("lon")})
    )
    return (
        row_cells.join(box_cells, ["_level", "_y", "_x"])
        .filter(F.col("lat").between(F.col("min_lat"), F.col("max_lat")))
        .filter(F.col("lon").between(F.col("min_lon"), F.col("max_lon")))
        .drop("_level", "_y", "_x")
    )
