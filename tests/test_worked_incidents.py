"""Test incident reports on small synthetic datasets against manually calculated results."""

import pytest

from tests.rows import (
    MINUTE_MS,
    drop_incident_key_columns,
    at,
    category,
    utc_datetime,
    sighting,
)


def test_lifecycle_spans_time_gaps_and_bounding_boxes(report):
    sightings = [
        sighting(at("10:00") + 999, magnitude=1),
        sighting(at("10:00") + 999, magnitude=2, bbox_name="ring"),
        sighting(at("10:05"), magnitude=3, delay_seconds=400),
        sighting(at("15:00"), magnitude=1, length_meters=900),
        sighting(at("15:15"), category="Jam"),
    ]
    assert drop_incident_key_columns(
        report("incident_lifecycles", incident_sightings=sightings)
    ) == [
        (utc_datetime("10:00"), utc_datetime("15:00"), 4, 2, 2, 400, 900, 2, 1, False),
        (utc_datetime("15:15"), utc_datetime("15:15"), 1, 1, 1, 90, 250, 2, 2, True),
    ]


def test_change_to_undefined_magnitude_is_not_an_escalation(report):
    magnitudes = {
        "10:00": 3,
        "10:10": 1,
        "10:15": 1,
        "11:00": 3,
        "11:15": 2,
        "11:30": 4,
    }
    sightings = [
        sighting(at(time_str), magnitude=magnitude)
        for time_str, magnitude in magnitudes.items()
    ]
    changes = report(
        "incident_change_log",
        incident_sightings=[*sightings, sighting(at("13:00"), category="Jam")],
    )
    assert drop_incident_key_columns(changes) == [
        (utc_datetime("10:00"), "appeared", None, 1),
        (utc_datetime("11:00"), "escalated", 1, 3),
        (utc_datetime("11:15"), "eased", 3, 2),
        (utc_datetime("11:30"), "regraded", 2, 4),
        (utc_datetime("11:45"), "cleared", 4, None),
        (utc_datetime("13:00"), "appeared", None, 2),
    ]


def test_breakdown_counts_incident_under_each_observed_magnitude(report):
    sightings = [
        sighting(),
        sighting(delay_seconds=0),
        sighting(magnitude=3),
        sighting(category="Fog", magnitude=9),
    ]
    groups = report(
        "incident_breakdown",
        incident_sightings=sightings,
        incident_categories=[category(1, "Accident")],
    )
    assert groups == [
        ("Accident", "Major", "Hazard", "high", 1, 1, 90.0, 90, 250.0),
        ("Accident", "Moderate", "Hazard", "high", 2, 1, 45.0, 90, 250.0),
        ("Fog", "Unknown", None, None, 1, 1, 90.0, 90, 250.0),
    ]


def test_clearance_times_exclude_ongoing_incidents(report):
    sightings = [
        sighting(
            at("10:00") + 15 * window_index * MINUTE_MS,
            from_location=f"Street {window_count}",
        )
        for window_count in (1, 4, 7)
        for window_index in range(window_count)
    ]
    ongoing = [sighting(at("20:00")), sighting(at("20:00"), category="Jam")]
    accidents, jams = report(
        "incident_clearance_times", incident_sightings=sightings * 2 + ongoing
    )
    assert accidents == pytest.approx(("Accident", 3, 1, 60.0, 60.0, 96.0, 2 / 3))
    assert jams == ("Jam", 0, 1, None, None, None, None)


def test_road_impact_uses_peak_delay_of_sightings_with_matching_road_number(report):
    sightings = [
        sighting(road_numbers="A1, A1,,B2 ", delay_seconds=100),
        sighting(at("10:15"), road_numbers="B2", delay_seconds=300),
        sighting(category="Road Closed", road_numbers="A1", delay_seconds=7),
        sighting(delay_seconds=999),
    ]
    assert report("road_number_impact", incident_sightings=sightings) == [
        ("A1", 2, 1, 1, 107),
        ("B2", 1, 0, 2, 300),
    ]


def test_heatmap_floors_cell_index_for_negative_latitudes(report):
    coords = {"lat": -0.0625, "lon": 0.0625}
    sightings = [sighting(**coords), sighting(lat=91.0), sighting(lat=None)]
    sightings += [
        sighting(at(time_str), category="Jam", delay_seconds=10, **coords)
        for time_str in ("10:00", "10:20")
    ]
    assert set(report("incident_heatmap", incident_sightings=sightings)) == {
        (10, -1, 0, 2, 3, 100, "Accident"),
        (100, -7, 6, 2, 3, 100, "Accident"),
        (1000, -63, 62, 2, 3, 100, "Accident"),
    }
