"""Generate small input tables consisting mostly of edge cases.

All data is synthetic, including the deliberately corrupted response bodies and messages. Values have
low cardinality, so ties and duplicates are common. Coordinates include points near a pole, on both
sides of the antimeridian and outside the valid range.
"""

import json
import math
import random
from datetime import date, timedelta

from roadloom.feeds.messages import DEAD_LETTER_TOPIC, FLOW, INCIDENTS
from tests import plain_avro, rows
from tests.rows import MINUTE_MS, at

POINTS = [
    rows.point("busy", 30.0, 31.0),
    rows.point("twin", 30.0, 31.0, city=None),
    rows.point("Twin ", 30.006, 31.002, city=""),
    rows.point("chain_a", 30.0131, 31.0017, city="007"),
    rows.point("جسر", 30.0203, 31.0041, city="مدينة/1"),
    rows.point("date_line_east", -16.5, 179.998),
    rows.point("date_line_west", -16.501, -179.997),
    rows.point("pole_a", 89.998, 10.0),
    rows.point("pole_b", 89.997, -165.0),
    rows.point("off_map", 95.0, 200.0),
    rows.point("nowhere", math.nan, 31.0),
    rows.point("", -0.0004, -0.0007),
    rows.point("n" * 101, 1.0, 1.0),
    rows.point("never_polled", 2.0, 2.0, city="c" * 51),
]
LOCATION_NAMES = [point["location_name"] for point in POINTS]

# Two five-hour periods spanning midnight, one week apart.
PERIOD_STARTS = (at("21:30", "2025-02-27"), at("21:30", "2025-03-06"))
PERIOD_MINUTES = 300


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    sightings = _generate_sightings(rng)
    return {
        "flow_readings": readings,
        "incident_sightings": sightings,
        "topic_messages": _generate_messages(rng, readings, sightings),
        "flow_responses": _generate_flow_responses(rng),
        "incident_responses": _generate_incident_responses(rng),
        "monitored_points": POINTS,
        "monitored_boxes": [
            rows.box("centre", 30.0, 31.0, 30.01, 31.01),
            rows.box("Centre", 29.99, 30.99, 30.0, 31.0, city=None),
            rows.box("busy", 29.0, 30.0, 31.0, 32.0, city=""),
            rows.box("world", -math.inf, -180.0, math.inf, 180.0),
            rows.box("dot", 30.0, 31.0, 30.0, 31.0),
            rows.box("inside_out", -17.0, 179.0, -16.0, -179.0),
        ],
        "location_versions": _generate_location_versions(rng),
        "location_changes": _generate_location_changes(rng),
        "incident_categories": [
            rows.category(3, "Accident"),
            rows.category(
                7, "Road closed", category_key="jam_10", causes_road_closure=True
            ),
            rows.category(8, "Never reported"),
        ],
        "calendar_periods": [
            rows.period("holiday", "2025-02-27", "2025-02-27", "Žebra day"),
            rows.period("holiday", "2025-02-26", "2025-02-27", "Zebra day"),
            rows.period("holiday", "2022-12-30", "2024-01-02"),
            rows.period("holiday", "2025-03-07", "2025-03-01", "Backwards"),
            rows.period("Holiday", "2025-03-06", "2025-03-06", "Wrong case"),
            *[rows.period("ramadan", "2025-03-01", "2025-03-29")] * 2,
            rows.period("school_term", "2025-03-07", "9999-12-31"),
        ],
    }


def _generate_readings(rng: random.Random) -> list[dict]:
    readings = [
        rows.reading("busy", at("00:00", "2023-01-01")),
        rows.reading("lonely", PERIOD_STARTS[0], 10),
    ]
    for point in [*POINTS[:-1], rows.point("unlisted")]:
        name, speed = point["location_name"], 60
        for start_ms in PERIOD_STARTS:
            minute = 0
            while minute < PERIOD_MINUTES:
                if rng.random() < 0.25 and name != "pole_a":
                    speed = rng.choice([0, 10, 20, 29, 30, 44, 45, 57, 58, 60, 66])
                timestamp_ms = (
                    start_ms + minute * MINUTE_MS + rng.choice([0, 0, 0, 1, 999, -1])
                )
                for copy_index in range(rng.choice([1, 1, 1, 2, 3])):
                    readings.append(
                        _generate_reading(
                            rng, point, timestamp_ms, speed, is_plain=not copy_index
                        )
                    )
                minute += (
                    2
                    if name == "busy"
                    else rng.choice([5] * 6 + [15] * 4 + [30, 45, 46, 80])
                )
    rng.shuffle(readings)
    return readings


def _generate_reading(
    rng: random.Random, point: dict, timestamp_ms: int, speed: int, is_plain: bool
) -> dict:
    name = point["location_name"]
    delay_ms = rng.choice(
        [500] * 8
        + [
            2 * MINUTE_MS,
            2 * MINUTE_MS + 1,
            20 * MINUTE_MS,
            90 * MINUTE_MS,
            9000 * MINUTE_MS,
        ]
    )
    defaults = {
        "query_lat": point["lat"],
        "query_lon": point["lon"],
        "broker_time": rows.millis_to_datetime(timestamp_ms + delay_ms),
    }
    edge_cases = [
        {},
        {"road_closed": True},
        {"frc": rng.choice(["", "frc2", "FRC0", "FRC6", "FRC123", "𝔽ℝℂ12"])},
        {"confidence": rng.choice([0.0, 0.49, 0.5, 0.79, 0.8])},
        {"segment_lat": 30.001},
        {"segment_lat": 29.999, "segment_lon": 31.001},
        {
            "current_travel_time": rng.choice([0, 95, 250, 2**31 - 1]),
            "free_flow_travel_time": rng.choice([-5, 90]),
        },
        {"free": rng.choice([0, -3, 160]), "speed": 137},
        {"speed": rng.choice([-1, 5, 65535])},
    ]
    overrides = {} if is_plain and rng.random() < 0.9 else rng.choice(edge_cases)
    return rows.reading(name, timestamp_ms, **{"speed": speed, **defaults, **overrides})


def _generate_sightings(rng: random.Random) -> list[dict]:
    timestamps = [
        "2025-02-27T22:00:00Z",
        " 2025-03-07T03:30:00.25+02:00 ",
        "2025-03-08T00:00:00",
        "2025-02-30T00:00:00Z",
    ]
    sightings = [
        rows.sighting(at("00:00", "2023-01-01")),
        rows.sighting(PERIOD_STARTS[0]),
    ]
    for _ in range(110):
        point = rng.choice(POINTS[:12])
        incident = {
            "category": rng.choice(
                ["Accident"] * 4
                + ["Jam", "Road closed", "ROAD CLOSED", "Road closed ", "", "c" * 101]
            ),
            "from_location": rng.choice([None, "", "First Street"]),
            "to_location": rng.choice([None, "", "First Street"]),
            "start_time": rng.choice([None, "", "soon", *timestamps]),
            "lat": rng.choice(
                [point["lat"], point["lat"] + rng.uniform(-0.004, 0.004)] * 6 + [None]
            ),
            "lon": rng.choice(
                [point["lon"], point["lon"] + rng.uniform(-0.004, 0.004)] * 6 + [None]
            ),
        }
        start_ms = rng.choice(PERIOD_STARTS)
        minute = rng.randrange(0, PERIOD_MINUTES, 15)
        for _ in range(rng.randint(1, 9)):
            timestamp_ms = (
                start_ms
                + min(minute, PERIOD_MINUTES) * MINUTE_MS
                + rng.choice([0, 0, 0, 1, 1000])
            )
            for _ in range(rng.choice([1, 1, 2, 3])):
                sighting_fields = {
                    "bbox_name": rng.choice(["centre", "Centre", "busy", "unlisted"]),
                    "magnitude": rng.choice([0, 1, 2, 2, 3, 4, 99999, -(2**31)]),
                    "delay_seconds": rng.choice([0, 1, 90, 2**31 - 1]),
                    "length_meters": rng.choice([0, 1, 1234]),
                    "road_numbers": rng.choice(
                        [None, "", "A1", "A1, a1,A1 ,, B2", "\tA1", "r" * 101]
                    ),
                    "end_time": rng.choice([None, "later", *timestamps]),
                }
                sightings.append(
                    rows.sighting(timestamp_ms, **incident, **sighting_fields)
                )
            minute += rng.choice([5, 15, 15, 15, 40, 45, 60])
    rng.shuffle(sightings)
    return sightings + sightings[:20]


def _generate_messages(
    rng: random.Random, readings: list[dict], sightings: list[dict]
) -> list[dict]:
    messages = []
    for feed, records in ((FLOW, readings[:300]), (INCIDENTS, sightings[:200])):
        offset = 2**20 - 70
        for record in records:
            offset += rng.choice([1] * 12 + [2, 5, 64, 200, 2**21])
            value = plain_avro.frame(record, feed)
            corrupt_values = [
                None,
                b"",
                value[:4],
                b"\x01" + value[1:],
                value[: rng.randrange(5, len(value))],
                value + b"tail",
            ]
            value = value if rng.random() < 0.85 else rng.choice(corrupt_values)
            metadata = {
                "partition_no": rng.choice([0] * 9 + [1]),
                "broker_time": record["broker_time"],
            }
            messages.append(
                rows.message(
                    feed.topic,
                    offset,
                    value,
                    msg_key=rng.choice([None, b"k"]),
                    **metadata
                )
            )
    samples = ((FLOW, rows.reading()), (INCIDENTS, rows.sighting()))
    valid_records = [
        {name: row[name] for name in feed.record.names} for feed, row in samples
    ]
    records = [
        *valid_records,
        valid_records[0] | {"current_speed_kmh": 1.5},
        valid_records[1] | {"magnitude": None},
        {"location_name": None},
        7,
    ]
    reasons = ("full", "Full", 5)
    dead_letters = [
        json.dumps({"reason": reason, "record": record}).encode()
        for reason in reasons
        for record in records
    ]
    for offset, value in enumerate(
        [*dead_letters, None, b"", b"[]", dead_letters[0][:40], b"\xff\xfe"]
    ):
        messages.append(
            rows.message(
                DEAD_LETTER_TOPIC, offset, value, msg_key=rng.choice([None, b"a", b"b"])
            )
        )
    return (
        messages + rng.sample(messages, 60) + [rows.message("Traffic-Flow", -3, None)]
    )


def _maybe_corrupt_response(
    rng: random.Random, body: dict
) -> tuple[str | None, int | None]:
    text = json.dumps(
        body, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    if rng.random() < 0.8:
        return text, 200
    bodies = [
        text,
        None,
        "",
        " { } ",
        "<html>",
        "[]",
        "null",
        text[:-2],
        text + "}",
        '{"notice": 1}',
    ]
    return rng.choice(bodies), rng.choice([200, 200, 200, 399, 400, None])


def _fuzz_fields(rng: random.Random, fields: dict, invalid_overrides: list) -> dict:
    fuzzed_fields = {
        name: value if rng.random() < 0.9 else None
        for name, value in fields.items()
        if rng.random() < 0.9
    }
    return fuzzed_fields | (rng.choice(invalid_overrides) if rng.random() < 0.2 else {})


def _generate_flow_responses(rng: random.Random) -> list[dict]:
    invalid_overrides = [
        {"currentSpeed": value} for value in ("9", 4.5, 2**31, True, [1])
    ]
    invalid_overrides += [
        {"frc": 3},
        {"confidence": "1"},
        {"roadClosure": 1},
        {"freeFlowTravelTime": -(2**31) - 1},
    ]
    responses = []
    for _ in range(200):
        line_coords = [
            {"latitude": 30 + step / 7, "longitude": 31 - step}
            for step in range(rng.randrange(5))
        ]
        fields = {
            "frc": rng.choice(["FRC2", "طريق", "FRC123"]),
            "currentSpeed": rng.choice([-1, 23, 57, 2**31 - 1]),
            "freeFlowSpeed": rng.choice([0, 16, 60, 80]),
            "currentTravelTime": 130,
            "freeFlowTravelTime": 100,
            "confidence": rng.choice([1, 0.83, 1e-7]),
            "roadClosure": rng.random() < 0.2,
            "coordinates": {"coordinate": line_coords},
        }
        body, status = _maybe_corrupt_response(
            rng,
            {
                "extra": [{}],
                "flowSegmentData": _fuzz_fields(rng, fields, invalid_overrides),
            },
        )
        timestamp_ms = (
            rng.choice(PERIOD_STARTS) + rng.randrange(0, PERIOD_MINUTES, 20) * MINUTE_MS
        )
        responses.append(
            rows.flow_response(
                body, status, rng.choice(LOCATION_NAMES[:4]), timestamp_ms
            )
        )
    return responses + responses[:10]


def _generate_incident_responses(rng: random.Random) -> list[dict]:
    invalid_overrides = [
        {"delay": "long"},
        {"iconCategory": 1.5},
        {"numberOfReports": 2**40},
        {"from": 5},
        {"roadNumbers": "A1"},
    ]
    line_coords = [[31.5, 30.25], [32, 30.5], [33.5, 30.75]]
    geometries = [
        ("Point", [31.2, 30.1, 9]),
        ("Point", [31.2]),
        ("Polygon", [line_coords]),
    ]
    geometries += [("LineString", line_coords[:size]) for size in range(4)]
    responses = []
    for _ in range(80):
        incidents = []
        for _ in range(rng.randrange(4)):
            properties = {
                "iconCategory": rng.randrange(16),
                "magnitudeOfDelay": rng.choice([1, 4, 99999]),
                "from": 'The "old" road',
                "to": "",
                "delay": 75,
                "length": rng.choice([12, 99.99, -0.5]),
                "roadNumbers": rng.choice([[], [""], ["A1"], ["A1", "ب2"]]),
                "startTime": "2025-02-27T22:00:00Z",
                "numberOfReports": 3,
            }
            geometry_type, coordinates = rng.choice(geometries)
            feature = {
                "geometry": {"type": geometry_type, "coordinates": coordinates},
                "properties": _fuzz_fields(rng, properties, invalid_overrides),
            }
            incidents.append(
                _fuzz_fields(rng, feature, [{"properties": []}])
                if rng.random() < 0.95
                else None
            )
        timestamp_ms = (
            rng.choice(PERIOD_STARTS) + rng.randrange(PERIOD_MINUTES) * MINUTE_MS
        )
        responses.append(
            rows.incident_response(
                *_maybe_corrupt_response(rng, {"incidents": incidents}), timestamp_ms
            )
        )
    return responses + responses[:5]


def _generate_location_versions(rng: random.Random) -> list[dict]:
    dates = [date(2024, 1, 1), date(2025, 2, 27), date(2025, 2, 28), date(2025, 3, 7)]
    versions = []
    for point in [*POINTS[:11], rows.point("retired", -0.00000004, math.inf)]:
        for version_number in sorted(rng.sample([1, 2, 3, 4], rng.randint(1, 3))):
            fields = {
                "lat": rng.choice([point["lat"]] * 9 + [None]),
                "lon": point["lon"],
                "city": rng.choice(["aldon", "Aldon"]),
                "area_zone": rng.choice([None, "east"]),
                "road_type": rng.choice([None, "local", "highway"]),
                "valid_from": rng.choice(dates),
                "valid_to": rng.choice([None, None, *dates]),
                "is_current": rng.random() < 0.7,
            }
            versions.append(
                rows.version(
                    3 * len(versions) + 5,
                    point["location_name"],
                    version_number,
                    **fields
                )
            )
    return versions + [rows.version(2, "steady")]


def _generate_location_changes(rng: random.Random) -> list[dict]:
    changes = []
    for change_id in range(90):
        location_key = rng.choice(
            [*LOCATION_NAMES[:6], "steady", "steady", "brand_new", "brand_new"]
        )
        effective_date = date(2025, 2, 26) + timedelta(days=rng.randrange(12))
        changes.append(
            rows.location_change(
                change_id,
                location_key,
                effective_date,
                road_type=rng.choice(["local", "local", None]),
            )
        )
    rng.shuffle(changes)
    return changes + changes[:8]
