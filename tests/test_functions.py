"""Tests for row-level transformations against hand-calculated values."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from roadloom.functions.common import inner_gap_lengths, round_half_away, round_quotient
from roadloom.functions.geo import distance_m, point_geometry
from roadloom.functions.times import (
    event_time,
    parse_iso_timestamp,
    slot_from_millis,
    time_key,
    utc_date,
)
from roadloom.lake.flow import enrich_readings, flow_windows
from tests.rows import (
    at,
    box,
    collect_dicts,
    millis_to_datetime,
    reading,
    sighting,
    collect_tuples,
)


def evaluate(spark, schema, inputs, expression):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row["result"]
        for row in collect_dicts(
            spark.createDataFrame(rows, schema).select(expression.alias("result"))
        )
    ]


def test_congestion_metrics_at_thresholds(table):
    cases = {
        (66, 60, False): (-10.0, -10.0, "free_flow"),
        (58, 60, False): (3.33, 3.3, "free_flow"),
        (57, 60, False): (5.0, 5.0, "light"),
        (45, 60, False): (25.0, 25.0, "light"),
        (30, 60, False): (50.0, 50.0, "moderate"),
        (29, 60, False): (51.67, 51.7, "heavy"),
        (0, 0, False): (None, 0.0, "free_flow"),
        (60, 60, True): (0.0, 0.0, "road_closed"),
    }
    readings = [
        reading(speed=speed, free=free_flow, road_closed=is_closed)
        for speed, free_flow, is_closed in cases
    ]
    enriched_df = enrich_readings(table("flow_readings", readings))
    actual = enriched_df.select(
        "speed_drop_pct", "congestion_severity_score", "congestion_level"
    ).collect()
    assert actual == list(cases.values())


def test_confidence_bands_and_delays(table):
    cases = {
        (0.8, 200): ("high", 1.67),
        (0.79, 90): ("medium", -0.17),
        (0.5, 100): ("medium", 0),
        (0.49, 130): ("low", 0.5),
    }
    readings = [
        reading(confidence=confidence, current_travel_time=seconds)
        for confidence, seconds in cases
    ]
    enriched_df = enrich_readings(table("flow_readings", readings))
    assert enriched_df.select(
        "confidence_band", "travel_time_delay_minutes"
    ).collect() == list(cases.values())


def test_window_labels_use_minimum_value_among_earliest_readings(table):
    readings = [
        reading(
            time=at("10:01"),
            speed=60,
            frc="FRC0",
            road_closed=True,
            confidence=0.9,
            segment_lat=30.5,
        ),
        reading(
            time=at("10:01"), speed=40, frc="FRC5", confidence=0.1, segment_lon=31.5
        ),
        reading(
            time=at("10:01:00.001"), speed=60, frc="", segment_lat=1.0, segment_lon=1.0
        ),
    ]
    label_columns = (
        "frc_code",
        "frc_label",
        "congestion_level",
        "confidence_band",
        "road_closed_flag",
        "lat",
        "lon",
    )
    expected = [("FRC0", "Local Road", "moderate", "high", False, 30.0, 31.0)]
    for ordered_readings in (readings, readings[::-1]):
        assert (
            collect_tuples(
                flow_windows(table("flow_readings", ordered_readings)), *label_columns
            )
            == expected
        )


def test_parses_only_iso_timestamps_regardless_of_session_timezone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Lima"})
    valid = {
        "2025-03-03T10:00:00Z": "10:00",
        " 2025-03-03 10:00:00.125 ": "10:00:00.125",
        "2025-03-03T12:30:00+0230": "10:00",
        "2025-03-03T05:00-05": "10:00",
        "2025-03-03T10:00Z": "10:00",
        "2025-03-03T10:00": "10:00",
        "2025-03-03": "00:00",
        "20250303T100000Z": "10:00",
        "20250303T1230+0230": "10:00",
        "2025-03-03T10:00:00,5Z": "10:00:00.500",
    }
    invalid = [
        None,
        "",
        "2025",
        "T10:00:00",
        "now",
        "2025-02-30T10:00:00Z",
        "2025-03-03T10:00:00 Asia/Tokyo",
    ]
    parsed = evaluate(
        spark, "text string", [*valid, *invalid], parse_iso_timestamp("text")
    )
    assert parsed == [
        millis_to_datetime(at(time_of_day)) for time_of_day in valid.values()
    ] + [None] * len(invalid)


def test_iso_timestamp_parsing_matches_python_fromisoformat(spark):
    extended = [
        f"2025-03-03{sep}10:20{seconds}"
        for sep in "T "
        for seconds in ("", ":30", ":30.25", ":30,123456")
    ]
    basic = [f"20250303T1020{seconds}" for seconds in ("", "30", "30.25", "30,5")]
    inputs = [
        "2025-03-03",
        *(
            time + zone
            for time in extended + basic
            for zone in ("", "Z", "+02", "-0330", "+05:45")
        ),
    ]
    expected = [
        dt.replace(tzinfo=dt.tzinfo or UTC).timestamp()
        for dt in map(datetime.fromisoformat, inputs)
    ]
    assert (
        evaluate(
            spark, "text string", inputs, parse_iso_timestamp("text").cast("double")
        )
        == expected
    )


def test_pre_epoch_timestamps_round_down(spark):
    time_parts = F.struct(
        event_time().alias("time"),
        utc_date().cast("string").alias("day"),
        time_key(slot_from_millis()).alias("key"),
    )
    assert evaluate(spark, "ingested_at long", [-1], time_parts) == [
        {"time": millis_to_datetime(-1000), "day": "1969-12-31", "key": 95}
    ]


def test_exact_halves_round_away_from_zero(spark):
    quotient = round_quotient(F.col("a"), F.col("b"), 2)
    pairs = [(2300, 160), (-2300, 160), (1005, 1000), (-1, 1000), (1, 0)]
    rounded = evaluate(spark, "a int, b int", pairs, quotient)
    assert rounded == [14.38, -14.38, 1.01, 0.0, None]
    assert math.copysign(1, rounded[3]) == 1


def test_rounding_preserves_non_finite_values(spark):
    rounded = evaluate(
        spark,
        "x double",
        [-3.125, 1e300, -math.inf, math.nan],
        round_half_away(F.col("x"), 2),
    )
    assert rounded[:3] == [-3.13, 1e300, -math.inf] and math.isnan(rounded[3])


def test_geometry_has_seven_decimals_and_longitude_first(spark):
    coordinates = [
        (30.1, -31.00000006),
        (-0.0, 1234567.0),
        (None, 1.0),
        (1.0, math.nan),
        (math.inf, 1.0),
    ]
    assert evaluate(spark, "lat double, lon double", coordinates, point_geometry()) == [
        "SRID=4326;POINT(-31.0000001 30.1000000)",
        "SRID=4326;POINT(1234567.0000000 0.0000000)",
        None,
        None,
        None,
    ]


def test_distance_handles_antipodes_and_null_coordinates(spark):
    latitudes = [step / 7 for step in range(600)]
    distances = evaluate(
        spark,
        "lat double",
        [*latitudes, None],
        distance_m("lat", F.lit(0.0), -F.col("lat"), F.lit(180.0)),
    )
    assert (
        distances[:-1] == pytest.approx([20_015_114.4] * len(latitudes))
        and distances[-1] is None
    )


def test_inner_gap_lengths_excludes_leading_and_trailing_gaps(spark):
    assert evaluate(
        spark,
        "bits string",
        ["00100011010", "111", "000"],
        inner_gap_lengths(F.col("bits")),
    ) == [[3, 1], [], []]
