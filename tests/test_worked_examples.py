"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import timedelta

from roadloom import catalog
from tests.rows import (
    at,
    millis_to_datetime,
    point,
    reading,
    sighting,
    collect_tuples,
    version,
    write_tables,
)

QUERIES = catalog.get_all_queries()


def test_road_closed_mid_window_counts_as_closed(spark, tmp_path):
    closed_by_time = {
        "10:00": False,
        "10:05": True,
        "10:15": False,
        "10:20": True,
        "10:30": False,
    }
    data_dir = write_tables(
        tmp_path,
        flow_readings=[
            reading(time=at(time), road_closed=closed)
            for time, closed in closed_by_time.items()
        ],
        incident_sightings=[
            sighting(at(time), category="Road closed") for time in ("10:16", "10:31")
        ],
        monitored_points=[point()],
    )
    assert collect_tuples(QUERIES["closure_cross_check"](spark, data_dir)) == [
        ("north_gate", 1, 1, 1)
    ]


def test_closure_ends_at_first_open_poll_regardless_of_gap(spark, tmp_path):
    closed_by_time = {
        "01:00": False,
        "02:00": True,
        "07:00": True,
        "19:00": False,
        "19:01": False,
        "20:00": True,
    }
    data_dir = write_tables(
        tmp_path,
        flow_readings=[
            reading(time=at(time), road_closed=closed)
            for time, closed in closed_by_time.items()
        ],
    )
    closures = collect_tuples(
        QUERIES["road_closure_spells"](spark, data_dir),
        "closed_at",
        "closed_polls",
        "closed_minutes",
    )
    assert closures == [(at("02:00"), 2, 17 * 60), (at("20:00"), 1, None)]


def test_lag_percentiles_are_exact_over_wide_value_range(spark, tmp_path):
    lags = [*range(1, 95), 20_000, 20_001, 20_002, 20_003, 86_400 * 300, 86_400 * 700]
    arrival_time = millis_to_datetime(at("12:00"))
    poll_times = [(arrival_time - timedelta(seconds=lag)).timestamp() for lag in lags]
    data_dir = write_tables(
        tmp_path,
        flow_readings=[
            reading(time=int(ts * 1000), broker_time=arrival_time) for ts in poll_times
        ],
    )
    expected = [("flow", "off_peak", 100, 50, 20_000, 86_400 * 300, 86_400 * 700)]
    assert collect_tuples(QUERIES["arrival_lag_profile"](spark, data_dir)) == expected


def test_nearest_location_selects_closest_and_breaks_ties_by_key(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        incident_sightings=[
            sighting(),
            sighting(),
            sighting(lat=30.009),
            sighting(lat=30.1),
            sighting(lat=None),
        ],
        location_versions=[
            version(1, "b", lat=30.001),
            version(2, "a", lat=30.001),
            version(3, "c", lat=30.01),
        ],
    )
    nearest = collect_tuples(
        QUERIES["nearest_location"](spark, data_dir), "lat", "location_key", "sightings"
    )
    assert nearest == [
        (30.0, "a", 2),
        (30.009, "c", 1),
        (30.1, None, 1),
        (None, None, 1),
    ]


def test_blind_spots_include_only_incidents_over_500_metres_from_all_monitored_points(
    spark, tmp_path
):
    sightings = [
        sighting(lat=30.0044),
        sighting(lat=30.0046),
        sighting(lat=30.0046, delay_seconds=200),
    ]
    data_dir = write_tables(
        tmp_path, incident_sightings=sightings, monitored_points=[point()]
    )
    assert collect_tuples(QUERIES["monitoring_blind_spots"](spark, data_dir)) == [
        (3000, 3100, 1, 200, 30.0046, 31.0)
    ]
