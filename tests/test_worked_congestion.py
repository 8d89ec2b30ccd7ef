"""Test congestion reports on small synthetic datasets against hand-calculated results."""

from datetime import date, timedelta

import pytest

from tests.rows import MINUTE_MS, at, utc_datetime, point, reading, version


def make_ratio_readings(
    name: str, ratio_by_time: dict[str, float | None], **fields
) -> list[dict]:
    return [
        reading(name, at(time), congestion_ratio=ratio, **fields)
        for time, ratio in ratio_by_time.items()
    ]


def test_window_uses_congestion_level_of_first_reading(report):
    readings = make_ratio_readings(
        "north_gate",
        {"10:00": 0.25, "10:01": 1.0, "10:15": 0.95, "10:30": None, "10:45": 0.5},
    )
    readings += make_ratio_readings(
        "north_gate", {"10:45": 0.75}
    ) + make_ratio_readings("unlisted", {"10:00": 1.0}, road_closed=True)
    assert report(
        "congestion_level_mix", flow_readings=readings, monitored_points=[point()]
    ) == [
        ("aldon", "free_flow", 1, 0.25),
        ("aldon", "heavy", 1, 0.25),
        ("aldon", "light", 2, 0.5),
        ("unknown", "road_closed", 1, 1.0),
    ]


def test_city_timeline_weights_locations_equally(report):
    readings = make_ratio_readings("b", {"10:00": 0.25}) * 9 + make_ratio_readings(
        "a", {"10:01": 0.0, "10:14": 0.5}
    )
    readings += make_ratio_readings("c", {"10:02": None}, road_closed=True)
    timeline = report(
        "city_congestion_timeline",
        flow_readings=readings,
        monitored_points=list(map(point, "abc")),
    )
    assert timeline == [("aldon", utc_datetime("10:00"), 3, 2, 1, 0.5, "a")]


def test_rollup_distinguishes_subtotals_from_unknown_locations(report):
    readings = [
        reading(speed=20, current_travel_time=160),
        reading(speed=40),
        reading("unlisted", speed=90),
    ]
    totals = report(
        "congestion_rollup", flow_readings=readings, location_versions=[version(1)]
    )
    known_metrics = (2, 1, 30.0, 30.0)
    unknown_metrics = (1, 1, 90.0, 0.0)
    assert totals == [
        (0, None, None, None, 3, 2, 50.0, 20.0),
        (1, "aldon", None, None, *known_metrics),
        (1, None, None, None, *unknown_metrics),
        (2, "aldon", "east", None, *known_metrics),
        (2, None, None, None, *unknown_metrics),
        (3, "aldon", "east", "local", *known_metrics),
        (3, None, None, None, *unknown_metrics),
    ]


def test_bottlenecks_rank_by_duration_then_severity_then_name(report):
    ratio_by_location = {
        "a": 0.375,
        "b": 0.25,
        "c": 0.25,
        "d": 0.125,
        "e": 0.375,
        "f": 0.5,
    }
    readings = [
        row
        for name, ratio in ratio_by_location.items()
        for row in make_ratio_readings(name, {"10:00": ratio})
    ]
    readings += make_ratio_readings("z", {"10:00": 0.375, "11:00": 0.375, "12:00": 1.0})
    ranking = report(
        "worst_locations_daily",
        flow_readings=readings,
        monitored_points=list(map(point, "abcdefz")),
    )
    assert ranking[0] == ("aldon", date(2025, 3, 3), 1, "z", 30, 3, 0.375)
    assert [row[2:4] for row in ranking[1:]] == [(2, "d"), (3, "b"), (4, "c"), (5, "a")]


def test_episode_ends_at_empty_window_but_not_at_midnight(report):
    readings = make_ratio_readings(
        "a", {"22:45": 0.5, "23:00": 0.25, "23:30": 0.375, "23:45": 0.0, "23:50": 0.25}
    )
    readings.append(reading("a", at("00:00", "2025-03-04"), congestion_ratio=0.125))
    assert report("congestion_episodes", flow_readings=readings) == [
        (
            "a",
            utc_datetime("23:00"),
            utc_datetime("23:15"),
            15,
            1,
            0.25,
            utc_datetime("23:00"),
        ),
        (
            "a",
            utc_datetime("23:30"),
            utc_datetime("00:15", "2025-03-04"),
            45,
            4,
            0.125,
            utc_datetime("23:45"),
        ),
    ]


def test_gaps_of_up_to_an_hour_are_interpolated(report):
    readings = [
        reading("a", at(time), speed)
        for time, speed in {"10:00": 10, "11:15": 60, "12:45": 5}.items()
    ]
    series = report(
        "flow_gap_fill",
        flow_readings=[*readings, reading("a", at("10:30"), speed=0, free=0)],
    )
    assert [
        (row[1] - utc_datetime("10:00")) / timedelta(minutes=1) for row in series
    ] == [0, 15, 30, 45, 60, 75, 165]
    assert [row[2] for row in series] == pytest.approx([10, 20, 30, 40, 50, 60, 5])
    assert [row[3:] for row in series] == [
        (1, False),
        *[(0, True)] * 4,
        (1, False),
        (1, False),
    ]


def test_frozen_feed_requires_six_identical_polls_at_most_30_minutes_apart(report):
    frozen = [
        reading("stuck", at("10:00") + 30 * poll * MINUTE_MS) for poll in range(6)
    ]
    too_sparse = [
        reading("slow", at("10:00") + 31 * poll * MINUTE_MS) for poll in range(6)
    ]
    too_short = [
        reading("brief", at("10:00") + poll * MINUTE_MS) for poll in range(5)
    ] * 2
    ignored = [
        reading("stuck", at("10:10"), speed=0, road_closed=True),
        reading("stuck", at("11:00"), speed=61),
    ]
    runs = report(
        "frozen_feed_runs", flow_readings=frozen + too_sparse + too_short + ignored
    )
    assert runs == [("stuck", at("10:00"), at("12:30"), 6, 60, 100, 1.0)]


def test_anomaly_requires_over_five_median_absolute_deviations_and_at_least_eight_samples(
    report,
):
    speeds = [10, 48, 48, 50, 50, 52, 52, 60]
    readings = [reading("a", speed=speed) for speed in speeds] + [
        reading("few", speed=speed) for speed in speeds[:7]
    ]
    assert report("speed_anomalies", flow_readings=readings) == [
        ("a", at("10:00"), 10, 8, 50.0, 2.0, -20.0)
    ]


def test_speed_percentiles_exclude_closures_and_empty_responses(report):
    readings = [reading(speed=speed) for speed in [20] * 30 + [40] * 40 + [70] * 30]
    readings += [reading(speed=0, road_closed=True), reading(speed=0, free=0)] * 50
    percentiles = report(
        "approx_speed_percentiles", flow_readings=readings, monitored_points=[point()]
    )
    assert percentiles == [("aldon", "FRC1", 100, 20, 40, 70)]
