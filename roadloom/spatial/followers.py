"""Find secondary incidents (followers): those that appear near an accident shortly after it.

Accidents are deduplicated by position and start time into *origins*, and all incidents likewise into *arrivals*.
Arrivals are indexed in an octree-style tree of cubes per grid cell and period (a time bucket as long as the horizon).
The trees are traversed breadth-first for all origins at once, with one join per level:

- A cube outside the radius, or with no arrival within the origin's horizon, is pruned.
- A cube fully inside the radius is counted from running totals. It is expanded only if it may contain the nearest follower.
- A cube that crosses the boundary is expanded until it has few enough arrivals to check individually.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadloom.functions.geo import (
    chord_to_arc_m,
    arc_to_chord_m,
    distance_m,
    to_cartesian,
    is_valid_position,
)
from roadloom.functions.times import HOUR_MS, MINUTE_MS
from roadloom.incidents.snapshots import INCIDENT_KEY_COLUMNS, aggregate_by_incident
from roadloom.operators.proximity import CELL_COLUMNS, MARGIN_M, Grid, as_sites
from roadloom.sources.storage import materialize

LEAF_ARRIVALS = 128

# Cube side length at each level below a grid cell, from 128 m down to about a nanometre, the limit of double precision.
_SIDES_M = [2.0**exponent for exponent in range(7, -31, -2)]

_ORIGIN = ["lat", "lon", "first_ingested_at"]
_SITE = ["site_lat", "site_lon"]
_COUNTS = ["followers", "follower_accidents"]
_AXES = ["x", "y", "z"]
_OWN_AXES = [f"own_{axis}" for axis in _AXES]


def find_secondary_incidents(
    sightings: DataFrame,
    radius_m: float = 500,
    horizon_ms: int = HOUR_MS,
    leaf_arrivals: int = LEAF_ARRIVALS,
) -> DataFrame:
    """For each accident, aggregate the incidents that first appear within `radius_m` and up to `horizon_ms` after it.

    `leaf_arrivals` is the leaf size. It trades tree depth against distance checks and does not affect the result.
    """
    is_accident = F.col("category") == "Accident"
    start_time = F.col("first_ingested_at")
    incidents = materialize(
        aggregate_by_incident(sightings).select(*INCIDENT_KEY_COLUMNS, start_time),
        "incidents",
    )
    accidents = incidents.filter(is_accident)
    arrivals = (
        as_sites(
            incidents.filter(is_valid_position()), "category", start_time.alias("at")
        )
        .groupBy(*_SITE, "at")
        .agg(
            F.count("*").alias("followers"),
            F.count_if(is_accident).alias("follower_accidents"),
        )
    )
    partial_counts = _traverse_octree(
        accidents.select(*_ORIGIN).distinct(),
        arrivals,
        radius_m,
        horizon_ms,
        leaf_arrivals,
    )
    agg_exprs = [
        *(F.sum(name).alias(name) for name in _COUNTS),
        *(F.min(name).alias(name) for name in ("chord_m", "at")),
    ]
    followers = (
        reduce(DataFrame.unionByName, partial_counts).groupBy(*_ORIGIN).agg(*agg_exprs)
    )
    return accidents.join(followers, _ORIGIN, "left").select(
        *accidents.columns,
        *(F.coalesce(name, F.lit(0)).alias(name) for name in _COUNTS),
        chord_to_arc_m(F.col("chord_m")).alias("nearest_follower_m"),
        ((F.col("at") - start_time) / MINUTE_MS).alias("first_follower_minutes"),
    )


def _traverse_octree(
    origins: DataFrame,
    arrivals: DataFrame,
    radius_m: float,
    horizon_ms: int,
    leaf_arrivals: int,
) -> Iterator[DataFrame]:
    """Yield partial aggregates of each origin's followers: counts, earliest time `at` and a nearest-distance upper bound."""
    grid = Grid(2 * max(radius_m, 1.0))
    period = F.floor(F.col("first_ingested_at") / horizon_ms)
    frontier = (
        grid.cover(
            origins.withColumns(dict(zip(_OWN_AXES, to_cartesian().values()))), radius_m
        )
        .withColumn("period", F.explode(F.array(period, period + 1)))
        .select(
            *_ORIGIN,
            *_OWN_AXES,
            _cube_key(None).alias("parent"),
            F.lit(False).alias("is_counted"),
        )
    )
    arrivals = (
        grid.place(arrivals, *_SITE)
        .withColumns(
            {**to_cartesian(*_SITE), "period": F.floor(F.col("at") / horizon_ms)}
        )
        .withColumn("parent", _cube_key(None))
    )
    for side_m in [None, *_SIDES_M]:
        arrivals = materialize(
            arrivals.withColumn("cube", _cube_key(side_m)), "arrivals"
        )
        candidates = materialize(
            _join_candidate_cubes(
                frontier, _summarize_cubes(arrivals), radius_m, horizon_ms
            ),
            "cubes-met",
        )
        is_leaf = (F.col("arrivals") <= leaf_arrivals) | F.lit(side_m == _SIDES_M[-1])
        yield _leaf_partial_counts(
            candidates.filter(is_leaf), arrivals, radius_m, horizon_ms
        )
        non_leaf_cubes = candidates.filter(~is_leaf)
        if non_leaf_cubes.isEmpty():
            return
        yield _contained_partial_counts(
            non_leaf_cubes.filter("is_inside"), arrivals, horizon_ms
        )
        cubes_to_expand = non_leaf_cubes.filter(
            "NOT is_point AND (may_be_nearest OR NOT is_inside)"
        )
        frontier = cubes_to_expand.selectExpr(
            *_ORIGIN, *_OWN_AXES, "cube AS parent", "is_inside AS is_counted"
        )
        parents = frontier.select("parent").distinct()
        arrivals = arrivals.withColumn("parent", F.col("cube")).join(
            parents, "parent", "left_semi"
        )


def _cube_key(side_m: float | None) -> Column:
    """Return the key of the cube of side `side_m` containing an arrival, or of its whole grid cell if `side_m` is None."""
    indices = [
        (F.floor(F.col(axis) / side_m) if side_m else F.lit(0).cast("bigint")).alias(
            axis
        )
        for axis in _AXES
    ]
    return F.struct(*CELL_COLUMNS, "period", *indices)


def _summarize_cubes(arrivals: DataFrame) -> DataFrame:
    """Compute each cube's arrival count, first and last arrival, bounding box, and whether it has only one position."""
    bounds = [
        F.expr(f"{agg}({name}) AS {agg}_{name}")
        for name in (*_AXES, *_SITE)
        for agg in ("min", "max")
    ]
    arrival = F.struct("at", *_AXES)
    cubes = arrivals.groupBy("parent", "cube").agg(
        F.count("*").alias("arrivals"),
        F.min(arrival).alias("first"),
        F.max(arrival).alias("last"),
        *bounds,
    )
    return cubes.withColumn(
        "is_point",
        F.expr("min_site_lat = max_site_lat AND min_site_lon = max_site_lon"),
    )


def _join_candidate_cubes(
    frontier: DataFrame, cubes: DataFrame, radius_m: float, horizon_ms: int
) -> DataFrame:
    """Join each origin to the child cubes of `parent` that still need counting or may contain its nearest follower."""
    axis_gaps = [
        (F.expr(f"min_{axis} - own_{axis}"), F.expr(f"own_{axis} - max_{axis}"))
        for axis in _AXES
    ]
    # A horizon spans the end of one period and the start of the next, so if any of a cube's arrivals is in it, this one is.
    witness = F.when(_is_same_period(horizon_ms), F.col("last")).otherwise(
        F.col("first")
    )
    distance_bounds = {
        "witness_m": _euclidean_norm(
            [
                F.col(origin_axis) - witness[axis]
                for origin_axis, axis in zip(_OWN_AXES, _AXES)
            ]
        ),
        "near_m": _euclidean_norm(
            [F.greatest(below, above, F.lit(0.0)) for below, above in axis_gaps]
        ),
        "far_m": _euclidean_norm([F.least(below, above) for below, above in axis_gaps]),
    }
    min_chord = F.col("near_m")
    max_chord = F.col("far_m")
    radius_chord = arc_to_chord_m(radius_m)
    is_point_inside = _is_within_radius(
        max_chord, radius_m, "min_site_lat", "min_site_lon"
    )
    is_inside = F.when(F.col("is_point"), is_point_inside).otherwise(
        max_chord < radius_chord - MARGIN_M
    )
    output_columns = [
        *_ORIGIN,
        *_OWN_AXES,
        "cube",
        "arrivals",
        "is_point",
        "is_counted",
        *distance_bounds,
    ]
    return (
        frontier.join(cubes, "parent")
        .withColumns(distance_bounds)
        .filter(
            _is_within_horizon(witness["at"], horizon_ms)
            & (min_chord <= radius_chord + MARGIN_M)
        )
        .select(*output_columns, is_inside.alias("is_inside"))
        .withColumn(
            "may_be_nearest",
            min_chord <= F.min("witness_m").over(Window.partitionBy(*_ORIGIN)),
        )
        .filter("may_be_nearest OR NOT is_counted")
    )


def _leaf_partial_counts(
    leaf_cubes: DataFrame, arrivals: DataFrame, radius_m: float, horizon_ms: int
) -> DataFrame:
    chord = _euclidean_norm(
        [
            F.col(origin_axis) - F.col(axis)
            for origin_axis, axis in zip(_OWN_AXES, _AXES)
        ]
    )
    is_follower = _is_within_horizon(F.col("at"), horizon_ms) & _is_within_radius(
        chord, radius_m, *_SITE
    )
    return _to_partial_counts(
        leaf_cubes.join(arrivals, "cube").filter(is_follower), chord
    )


def _contained_partial_counts(
    contained_cubes: DataFrame, arrivals: DataFrame, horizon_ms: int
) -> DataFrame:
    """Aggregate each cube's arrivals after the origin's start (same period) or up to the end of its horizon (next period).

    The running totals are over distinct timestamps, so they have at most two rows per millisecond of a period.
    """
    start_time = F.col("first_ingested_at")
    is_same_period = _is_same_period(horizon_ms)
    cutoff = F.when(is_same_period, start_time).otherwise(start_time + horizon_ms)
    cutoffs = contained_cubes.select(
        "cube", start_time, cutoff.alias("time")
    ).distinct()
    counts_by_time = arrivals.groupBy("cube", "at").agg(
        *(F.sum(name).alias(name) for name in _COUNTS)
    )
    timeline = cutoffs.unionByName(
        counts_by_time.withColumn("time", F.col("at")), allowMissingColumns=True
    )

    after_cutoff = (
        Window.partitionBy("cube")
        .orderBy(F.desc("time"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    up_to_cutoff = Window.partitionBy("cube").orderBy("time")
    agg_exprs = {name: F.sum(name) for name in _COUNTS} | {"at": F.min("at")}
    running_totals = timeline.withColumns(
        {
            name: F.when(is_same_period, agg.over(after_cutoff)).otherwise(
                agg.over(up_to_cutoff)
            )
            for name, agg in agg_exprs.items()
        }
    )
    return _to_partial_counts(
        contained_cubes.join(running_totals, ["cube", "first_ingested_at"]),
        F.col("witness_m"),
    )


def _to_partial_counts(matches: DataFrame, chord: Column) -> DataFrame:
    counts = [F.when(~F.col("is_counted"), F.col(name)).alias(name) for name in _COUNTS]
    return matches.select(*_ORIGIN, *counts, "at", chord.alias("chord_m"))


def _is_same_period(horizon_ms: int) -> Column:
    return F.floor(F.col("first_ingested_at") / horizon_ms) == F.col("cube.period")


def _is_within_horizon(at: Column, horizon_ms: int) -> Column:
    return (at - F.col("first_ingested_at")).between(1, horizon_ms)


def _is_within_radius(chord: Column, radius_m: float, lat: str, lon: str) -> Column:
    """Check the radius using chord distance, falling back to great-circle distance near the boundary."""
    radius_chord = arc_to_chord_m(radius_m)
    return (chord <= radius_chord + MARGIN_M) & (
        (chord < radius_chord - MARGIN_M)
        | (distance_m("lat", "lon", lat, lon) <= radius_m)
    )


def _euclidean_norm(components: list[Column]) -> Column:
    x, y, z = components
    return F.sqrt(x * x + y * y + z * z)
