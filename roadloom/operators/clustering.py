"""Exact single-linkage clustering of events in space and time, without enumerating all nearby pairs."""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadloom.functions.geo import distance_m, to_cartesian
from roadloom.functions.times import SLOTS_PER_DAY
from roadloom.operators.components import connected_components, node_id
from roadloom.operators.proximity import CELL_COLUMNS, Grid
from roadloom.sources.storage import materialize

# Safety factor for rounding error and the difference between chord and arc length, for radii up to 1,000 km.
_SLACK = 1.01

# Positions closer than this are treated as identical.
_RESOLUTION_M = 1e-7

_CUTS_PER_PASS = 4
_REGION_DEGREES = 0.25


def cluster_events(
    events: DataFrame, radius_m: float, max_slot_gap: int, by: Sequence[str]
) -> DataFrame:
    """Add a `cluster` id to events that have a valid `lat` and `lon`, a `slot` and non-null `by` columns.

    Two events are linked if their `by` columns match and they are at most `radius_m` and `max_slot_gap`
    slots apart. A cluster is a connected component of the resulting graph.

    Space is divided into cubes small enough that all events in the same cube and slot are linked. Each such
    group becomes a single node regardless of its size, and the geometry bounds the degree of each node.
    """
    cube_size_m = radius_m / math.sqrt(3) / _SLACK
    cube_cols = {
        f"_cube_{name}": F.floor(axis / cube_size_m)
        for name, axis in to_cartesian().items()
    }
    node_key = [*by, "slot", *cube_cols]
    events = materialize(events.withColumns(cube_cols), "events")

    node = node_id(F.monotonically_increasing_id()).alias("node")
    groups = events.groupBy(*node_key).agg(*_bounding_sphere_aggs())
    nodes = materialize(groups.select(*node_key, "anchor.*", "spread_m", node), "nodes")
    members = events.join(nodes.select(*node_key, "node"), node_key).drop(*cube_cols)

    candidates = materialize(
        _find_candidate_edges(nodes, radius_m, max_slot_gap, by), "links"
    )
    edges = reduce(
        DataFrame.union,
        _verify_candidate_edges(candidates, members, radius_m, cube_size_m),
    )

    clustered = members.join(connected_components(edges), "node", "left")
    return clustered.withColumn("cluster", F.coalesce("component", "node")).drop(
        "node", "component"
    )


def _find_candidate_edges(
    nodes: DataFrame, radius_m: float, max_slot_gap: int, by: Sequence[str]
) -> DataFrame:
    """Return node pairs that may be linked, with `is_certain` set if their anchors are within `radius_m`."""
    grid = Grid(2 * radius_m)
    sphere = F.struct("node", "slot", "lat", "lon", "spread_m")
    earlier = grid.cover(nodes, F.col("spread_m") + radius_m).select(
        *by, *CELL_COLUMNS, "slot", sphere.alias("a")
    )
    join_slot = F.explode(F.sequence(F.col("slot") - max_slot_gap, F.col("slot")))
    later = grid.cover(nodes, F.col("spread_m")).select(
        *by, *CELL_COLUMNS, sphere.alias("b"), join_slot.alias("slot")
    )
    anchor_distance = distance_m("a.lat", "a.lon", "b.lat", "b.lon")
    region_cell = [
        F.floor(F.col(axis) / _REGION_DEGREES) for axis in ("a.lat", "a.lon")
    ]
    return (
        earlier.join(later, [*by, *CELL_COLUMNS, "slot"])
        .filter(
            (F.col("a.slot") < F.col("b.slot")) | (F.col("a.node") < F.col("b.node"))
        )
        .filter(anchor_distance <= radius_m + F.col("a.spread_m") + F.col("b.spread_m"))
        .select(
            F.col("a.node").alias("src"),
            F.col("b.node").alias("dst"),
            F.xxhash64(*region_cell, F.floor(F.col("slot") / SLOTS_PER_DAY)).alias(
                "region"
            ),
            (anchor_distance <= radius_m).alias("is_certain"),
        )
    )


def _bounding_sphere_aggs() -> list[Column]:
    """Return aggregates for a group's bounding sphere: centre `anchor` (one of its positions) and radius `spread_m`."""
    diagonal = F.sqrt(
        sum(F.pow(F.max(axis) - F.min(axis), 2) for axis in to_cartesian().values())
    )
    spread = F.when(diagonal < _RESOLUTION_M, 0.0).otherwise(diagonal * _SLACK)
    return [F.min(F.struct("lat", "lon")).alias("anchor"), spread.alias("spread_m")]


def _verify_candidate_edges(
    candidates: DataFrame, members: DataFrame, radius_m: float, cube_size_m: float
) -> Iterator[DataFrame]:
    """Yield the candidate edges where some `src` event is within `radius_m` of some `dst` event.

    The cubes of unresolved pairs are subdivided iteratively. An edge is confirmed once two subcube anchors are
    in range, and subcube pairs entirely out of range are pruned. This avoids a cross join between dense nodes.
    """

    def cube_index(size_m: float) -> Column:
        return F.array(*(F.floor(axis / size_m) for axis in to_cartesian().values()))

    edge_key = ["src", "dst", "region"]
    root_index = F.array().cast("array<bigint>")
    pairs = candidates.withColumns({"src_part": root_index, "dst_part": root_index})
    parent = root_index
    while True:
        confirmed = pairs.filter("is_certain").select(*edge_key)
        yield confirmed
        unresolved = (
            pairs.filter("NOT is_certain")
            .join(confirmed, edge_key, "left_anti")
            .drop("is_certain")
            .distinct()
        )
        if unresolved.isEmpty():
            return
        cube_size_m /= _CUTS_PER_PASS
        unresolved_nodes = unresolved.select(
            F.explode(F.array("src", "dst")).alias("node")
        )
        subcubes = (
            members.join(unresolved_nodes, "node", "left_semi")
            .groupBy(
                "node", parent.alias("parent"), cube_index(cube_size_m).alias("part")
            )
            .agg(*_bounding_sphere_aggs())
            .select("node", "parent", F.struct("part", "anchor.*", "spread_m"))
        )
        anchor_distance = distance_m("a.lat", "a.lon", "b.lat", "b.lon")
        refined = (
            unresolved.join(subcubes.toDF("src", "src_part", "a"), ["src", "src_part"])
            .join(subcubes.toDF("dst", "dst_part", "b"), ["dst", "dst_part"])
            .filter(
                anchor_distance <= radius_m + F.col("a.spread_m") + F.col("b.spread_m")
            )
            .select(*edge_key, "a.part", "b.part", anchor_distance <= radius_m)
        )
        pairs = materialize(
            refined.toDF(*edge_key, "src_part", "dst_part", "is_certain"), "links"
        )
        parent = cube_index(cube_size_m)
