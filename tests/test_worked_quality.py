"""Test data quality checks on small synthetic datasets against manually calculated results."""

from datetime import date

import pytest

from tests.rows import (
    MINUTE_MS,
    at,
    category,
    millis_to_datetime,
    utc_datetime,
    point,
    reading,
    sighting,
    version,
)

DAY = date(2025, 3, 3)
NEW_YEAR = date(2024, 1, 1)
MIDSUMMER = date(2024, 6, 21)


def test_rejected_fact_row_lists_all_violated_constraints(report):
    readings = [
        reading("sound", speed=32767),
        reading("sound", at("10:01"), frc="FRC100"),
        reading("spoilt", at("10:07", "2023-12-31"), speed=32768, frc="FRC100"),
    ]
    invalid_sighting = sighting(
        at("10:03") + 999, magnitude=40_000, road_numbers="x" * 101
    )
    sightings = [sighting(road_numbers="é" * 100), invalid_sighting, invalid_sighting]
    assert report(
        "check_row_constraints", flow_readings=readings, incident_sightings=sightings
    ) == [
        (
            "fact_incidents",
            "centre",
            utc_datetime("10:03"),
            "magnitude_overflow,roads_too_long",
        ),
        (
            "fact_incidents",
            "centre",
            utc_datetime("10:03"),
            "magnitude_overflow,roads_too_long",
        ),
        (
            "fact_traffic_flow",
            "spoilt",
            utc_datetime("10:00", "2023-12-31"),
            "date_missing,frc_too_long,speed_overflow",
        ),
    ]


def test_unique_key_check_skips_null_keys_and_is_case_sensitive(report):
    summary = report(
        "check_unique_keys",
        flow_readings=[reading(), reading(), reading(speed=5), reading("North_gate")],
        incident_sightings=[sighting(start_time=None)] * 2,
        location_versions=[version(1), version(2, number=2)],
    )
    assert summary == [
        ("current_location", 2, 0, 1, 1, 2),
        ("location_version", 2, 0, 0, 0, 1),
        ("reading", 4, 0, 1, 2, 3),
        ("sighting", 2, 2, 0, 0, 0),
    ]


def test_orphan_row_is_counted_for_each_violated_foreign_key(report):
    in_range_ms = at("10:00")
    out_of_range_ms = at("00:00", "2027-01-01")
    violations = report(
        "check_foreign_keys",
        flow_readings=[
            reading(time=out_of_range_ms - 1),
            reading("retired", in_range_ms),
            reading("retired", out_of_range_ms),
        ],
        incident_sightings=[
            sighting(bbox_name="north_gate"),
            sighting(category="accident"),
        ],
        location_versions=[version(1), version(2, "retired", is_current=False)],
        incident_categories=[category(1, "Accident")],
    )
    assert violations == [
        ("flow_date", "2027-01-01", 1, out_of_range_ms, out_of_range_ms),
        ("flow_location", "retired", 2, in_range_ms, out_of_range_ms),
        ("incident_category", "accident", 1, in_range_ms, in_range_ms),
        ("incident_location", "centre", 1, in_range_ms, in_range_ms),
    ]


def test_history_audit_allows_version_starting_on_previous_end_date(report):
    versions = [
        version(1, "sound", valid_to=MIDSUMMER, is_current=False),
        version(2, "sound", 2, valid_from=MIDSUMMER),
        version(3, "doubled"),
        version(4, "doubled", 2, valid_from=MIDSUMMER),
        version(
            5, "holed", 2, valid_from=NEW_YEAR, valid_to=NEW_YEAR, is_current=False
        ),
        version(6, "holed", 4, valid_from=MIDSUMMER, is_current=False),
    ]
    assert report("location_history_audit", location_versions=versions) == [
        ("doubled", "many_current", 2),
        ("doubled", "overlap", 1),
        ("holed", "date_gap", 1),
        ("holed", "empty_range", 1),
        ("holed", "flag_mismatch", 1),
        ("holed", "no_current", 1),
        ("holed", "version_gap", 2),
    ]


def test_config_drift_is_measured_against_latest_current_version(report):
    versions = [
        version(1, lat=31.0),
        version(2, number=2, lat=30.001),
        version(3, "unplaced", lat=None),
        version(4, "retired", is_current=False),
    ]
    drift = report(
        "location_config_drift",
        monitored_points=[point(), point("unplaced")],
        location_versions=versions,
        flow_readings=[reading("stray"), reading("stray", at("11:00"))],
    )
    assert drift == [
        ("north_gate", True, True, 0, None, pytest.approx(111.195, abs=0.001)),
        ("stray", False, False, 2, at("11:00"), None),
        ("unplaced", True, True, 0, None, None),
    ]


def test_quality_profile_does_not_flag_reading_at_exact_thresholds(report):
    coords = {"segment_lat": 30.0, "segment_lon": 31.0}
    readings = [
        reading(),
        reading(segment_lat=30.0),
        reading(time=at("10:30"), free=0),
        reading(
            time=at("11:30"),
            speed=251,
            confidence=0.4,
            broker_time=millis_to_datetime(at("11:30") + 2 * MINUTE_MS + 1),
        ),
        reading(
            time=at("11:31"),
            speed=250,
            confidence=0.5,
            broker_time=utc_datetime("11:33"),
            **coords,
        ),
    ]
    assert report("flow_quality_profile", flow_readings=readings) == [
        ("north_gate", DAY, 5, 1, 1, 4, 1, 1, 1, 3, 4, 3)
    ]


def test_reconciliation_counts_each_reading_as_open_rejected_or_gold(report):
    readings = [
        reading(),
        reading(),
        reading("stray"),
        reading("fast", speed=65535),
        reading(time=at("10:17")),
    ]
    layer_counts = report(
        "layer_reconciliation", flow_readings=readings, location_versions=[version(1)]
    )
    assert layer_counts == [(DAY, 5, 3, 2, 1, 1, 1, 3)]


def test_late_reading_is_dropped_once_watermark_reaches_window_end(report):
    late_events = [
        ("north_gate", "10:01"),
        ("south_gate", "10:02"),
        ("south_gate", "10:16"),
    ]
    readings = [
        reading(name, at(time_str), broker_time=utc_datetime("10:50"))
        for name, time_str in late_events
    ]
    losses = report(
        "watermark_loss_audit",
        flow_readings=[reading(), reading(time=at("10:30")), *readings],
    )
    assert sorted(losses) == [
        (2, DAY, 5, 2, 2, 1),
        (15, DAY, 5, 2, 2, 1),
        (60, DAY, 5, 0, 0, 0),
        (1440, DAY, 5, 0, 0, 0),
    ]
