"""Test spatial analyses on small synthetic datasets against manually calculated results."""

import pytest

from tests.rows import (
    MINUTE_MS,
    drop_incident_key_columns,
    at,
    box,
    utc_datetime,
    point,
    reading,
    sighting,
    version,
)

METRES_PER_DEGREE = 111_195.08


def north(metres: float) -> float:
    """Return the latitude the given number of metres north of the row builders' default location."""
    return 30 + metres / METRES_PER_DEGREE


def test_bounding_box_includes_incidents_on_boundary(report):
    boxes = [
        box("centre", 29, 30, 31, 32),
        box("corner", 30, 31, 30.5, 31.5, city=None),
        box("backwards", 31, 30, 29, 32),
        box("beside", 30.001, 31, 31, 32),
    ]
    sightings = [sighting(), sighting(at("11:00")), sighting(lat=None)]
    matches = report(
        "incidents_in_boxes", incident_sightings=sightings, monitored_boxes=boxes
    )
    assert drop_incident_key_columns(matches) == [
        ("centre", "aldon", True),
        ("corner", "unknown", False),
    ]


def test_coverage_is_grouped_by_point_city(report):
    boxes = [
        box("wide", 29, 30, 31, 32, city="elsewhere"),
        box("narrow", 30, 31, 30.1, 31.1),
    ]
    points = [
        point("in_both"),
        point("outside", lat=40.0),
        point("in_one", lat=29.5, city=None),
    ]
    coverage = report(
        "point_box_coverage", monitored_points=points, monitored_boxes=boxes
    )
    assert coverage == [("aldon", 2, 1, 1, 1.0), ("unknown", 1, 0, 0, 1.0)]


def test_radius_search_matches_across_antimeridian(report):
    versions = [
        version(1, "across", lat=0.0, lon=-179.999),
        version(2, "far", lat=0.0, lon=179.989),
        version(3, "moved", lat=0.0, lon=179.999),
        version(4, "moved", 2),
    ]
    sightings = [sighting(lat=0.0, lon=179.999)] * 2
    pairs = report(
        "incidents_within_radius",
        incident_sightings=sightings,
        location_versions=versions,
    )
    assert drop_incident_key_columns(pairs) == [
        ("across", 1, pytest.approx(0.002 * METRES_PER_DEGREE))
    ]


def test_daily_totals_sum_peak_delay_per_incident_and_day(report):
    sightings = [
        sighting(at("10:00"), delay_seconds=100),
        sighting(at("11:00"), delay_seconds=300),
        sighting(at("00:00", "2025-03-04"), delay_seconds=10),
        sighting(category="ROAD CLOSED", lat=north(1990), delay_seconds=50),
        sighting(category="Road Closed ", lat=north(2010), delay_seconds=7),
    ]
    assert report(
        "daily_location_incidents",
        incident_sightings=sightings,
        location_versions=[version(1)],
    ) == [
        (20250303, "north_gate", 2, 1, 3, 350),
        (20250303, None, 1, 0, 1, 7),
        (20250304, "north_gate", 1, 0, 1, 10),
    ]


def test_flow_impact_averages_readings_over_full_15_minute_windows(report):
    speeds = {
        "08:59": 0,
        "09:00": 60,
        "10:00": 20,
        "10:01": 20,
        "10:29": 80,
        "11:30": 0,
    }
    readings = [
        reading(time=at(time_str), speed=speed, free=80)
        for time_str, speed in speeds.items()
    ]
    impacts = report(
        "incident_flow_impact",
        incident_sightings=[sighting(at("10:10")), sighting(at("10:20"))],
        flow_readings=[*readings, reading("far"), reading("silent", at("09:30"))],
        monitored_points=[
            point(lat=north(490)),
            point("far", north(510)),
            point("silent"),
        ],
    )
    assert drop_incident_key_columns(impacts) == [
        ("north_gate", pytest.approx(490), 0.75, 0.5, None, 3)
    ]


def test_congestion_is_attributed_to_accidents_for_three_windows_but_not_to_jams(
    report,
):
    congested = [
        reading(time=at(time_str), speed=10)
        for time_str in ("10:00", "10:15", "10:30", "10:45", "12:00")
    ]
    sightings = [
        sighting(at("10:20"), lat=north(990)),
        sighting(at("10:29"), category="Fog"),
        sighting(at("12:00"), lat=north(1010)),
        sighting(at("12:00"), category="Jam"),
    ]
    summary = report(
        "unexplained_congestion",
        flow_readings=[
            *congested,
            reading(time=at("13:00"), speed=30),
            reading("stray", speed=10),
        ],
        incident_sightings=sightings,
        monitored_points=[point()],
    )
    assert summary == [("north_gate", 5, 3, 2, 0.4)]


def test_lagged_correlation_requires_twelve_paired_windows(report):
    speeds = [60, 15, 30, 45, 15, 60, 0, 30, 45, 60, 15, 0]
    readings = [
        reading(name, at(start) + window_index * 15 * MINUTE_MS, speed)
        for name, start in (("upstream", "10:00"), ("downstream", "10:15"))
        for window_index, speed in enumerate(speeds)
    ]
    points = [point("upstream"), point("downstream", north(900))]
    correlations = report(
        "congestion_propagation", flow_readings=readings, monitored_points=points
    )
    assert correlations == [
        ("upstream", "downstream", 15, pytest.approx(900), 12, pytest.approx(1))
    ]


def test_hotspot_clusters_connect_diagonally_but_not_through_sparse_cells(report):
    incident_counts = {
        (6000, 6201): 3,
        (6001, 6200): 3,
        (6002, 6200): 2,
        (6003, 6200): 3,
    }
    sightings = [
        sighting(lat=(y + 0.5) / 200, lon=(x + 0.5) / 200, to_location=f"Street {i}")
        for (y, x), count in incident_counts.items()
        for i in range(count)
    ]
    assert report("incident_hotspot_clusters", incident_sightings=sightings * 2) == [
        (6000, 6201, 2, 6, pytest.approx(30.005), pytest.approx(31.005)),
        (6003, 6200, 1, 3, pytest.approx(30.0175), pytest.approx(31.0025)),
    ]


def test_congestion_cluster_expands_in_both_directions_and_ends_at_uncongested_window(
    report,
):
    points = [point("south"), point("middle", north(900)), point("north", north(1800))]
    windows = [("middle", "10:00", 15), ("south", "10:15", 15), ("north", "10:15", 0)]
    windows += [("north", "10:30", 30), ("north", "10:45", 15)]
    readings = [reading(name, at(time_str), speed) for name, time_str, speed in windows]
    assert report(
        "congestion_clusters", flow_readings=readings, monitored_points=points
    ) == [
        ("middle", utc_datetime("10:00"), utc_datetime("10:30"), 3, 3, 0.0),
        ("north", utc_datetime("10:45"), utc_datetime("11:00"), 1, 1, 0.25),
    ]


def test_identity_resolution_links_nearby_midpoints_and_splits_on_long_time_gap(report):
    sightings = [
        sighting(at("10:00")),
        sighting(at("10:05")),
        sighting(at("10:44"), lat=north(190), delay_seconds=500),
        sighting(at("11:00"), lat=north(380)),
        sighting(at("11:45"), lat=north(380)),
        sighting(at("10:00"), category="Jam"),
    ]
    assert report("incident_identity_resolution", incident_sightings=sightings) == [
        (
            "Accident",
            utc_datetime("10:00"),
            30.0,
            31.0,
            utc_datetime("11:00"),
            3,
            4,
            500,
        ),
        (
            "Accident",
            utc_datetime("11:45"),
            north(380),
            31.0,
            utc_datetime("11:45"),
            1,
            1,
            90,
        ),
        ("Jam", utc_datetime("10:00"), 30.0, 31.0, utc_datetime("10:00"), 1, 1, 90),
    ]
