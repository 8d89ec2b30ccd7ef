"""Tests for the secondary incident search against a brute-force pairwise comparison on synthetic clusters."""

import math
import random

import numpy as np
import pytest

from roadloom.functions.geo import EARTH_RADIUS_M, METRES_PER_DEGREE
from roadloom.sources.storage import materialize
from roadloom.spatial import followers
from tests.rows import MINUTE_MS, at, sighting


def generate_clustered_sightings(
    size: int, side_m: float, span_minutes: int, lat: float = 30.0, lon: float = 31.0
) -> list[dict]:
    rng = random.Random(size)
    side_degrees = side_m / METRES_PER_DEGREE
    return [
        sighting(
            at("10:00") + rng.randrange(span_minutes) * MINUTE_MS,
            category=rng.choice(["Accident", "Accident", "Jam"]),
            from_location=f"junction {index} near {lat}, {lon}",
            lat=lat + rng.random() * side_degrees,
            lon=(lon + rng.random() * side_degrees + 180) % 360 - 180,
        )
        for index in range(size)
    ]


def compare_all_pairs(incidents: list[dict]) -> dict[str, tuple]:
    lat, lon = (np.radians([row[name] for row in incidents]) for name in ("lat", "lon"))
    timestamps = np.array([row["ingested_at"] for row in incidents])
    is_accident = np.array([row["category"] == "Accident" for row in incidents])
    expected = {}
    for primary_idx in np.flatnonzero(is_accident):
        lon_term = (
            np.cos(lat)
            * math.cos(lat[primary_idx])
            * np.sin((lon - lon[primary_idx]) / 2) ** 2
        )
        distances_m = (
            2
            * EARTH_RADIUS_M
            * np.arcsin(np.sqrt(np.sin((lat - lat[primary_idx]) / 2) ** 2 + lon_term))
        )
        lag_minutes = (timestamps - timestamps[primary_idx]) / MINUTE_MS
        is_secondary = (distances_m <= 500) & (lag_minutes > 0) & (lag_minutes <= 60)
        minimums = (
            (distances_m[is_secondary].min(), lag_minutes[is_secondary].min())
            if is_secondary.any()
            else (None, None)
        )
        expected[incidents[primary_idx]["from_location"]] = (
            is_secondary.sum(),
            (is_secondary & is_accident).sum(),
            *minimums,
        )
    return expected


@pytest.mark.parametrize("leaf_arrivals", [3, followers.LEAF_ARRIVALS])
def test_tree_search_matches_brute_force(table, leaf_arrivals):
    hotspot_lats = [
        30.5 + offset_m / METRES_PER_DEGREE for offset_m in (0, 499.9995, -500.0005)
    ]
    incidents = [
        *generate_clustered_sightings(1500, 1100, 150),
        *generate_clustered_sightings(200, 700, 130, lat=-10.0, lon=179.997),
        *generate_clustered_sightings(100, 700, 70, lat=89.993),
        *(
            row
            for lat in hotspot_lats
            for row in generate_clustered_sightings(300, 0, 120, lat=lat)
        ),
    ]
    actual = followers.find_secondary_incidents(
        table("incident_sightings", incidents), leaf_arrivals=leaf_arrivals
    ).collect()
    expected = compare_all_pairs(incidents)
    assert len(actual) == len(expected)
    for row in actual:
        assert row[-4:] == pytest.approx(expected[row.from_location], abs=1e-6)


@pytest.mark.parametrize("side_m, most_growth", [(220, 7), (700, 10)])
def test_tree_search_scales_subquadratically(table, monkeypatch, side_m, most_growth):
    leaf_size, step_counts = 16, []

    def materialize_and_count_steps(df, label):
        materialized_df = materialize(df, label)
        if label == "cubes-met":
            step_counts[-1] += (
                materialized_df.selectExpr(
                    f"sum(if(arrivals <= {leaf_size}, arrivals, 1))"
                ).first()[0]
                or 0
            )
        return materialized_df

    monkeypatch.setattr(followers, "materialize", materialize_and_count_steps)
    for size in (2000, 8000):
        step_counts.append(0)
        followers.find_secondary_incidents(
            table("incident_sightings", generate_clustered_sightings(size, side_m, 60)),
            leaf_arrivals=leaf_size,
        )
    assert 0 < step_counts[1] < most_growth * step_counts[0]
