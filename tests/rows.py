"""Input row builders for tests. All names, coordinates and values are synthetic."""

import json
import math
import uuid
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from roadloom.incidents.snapshots import INCIDENT_KEY_COLUMNS
from roadloom.schemas import INPUT_TABLES

MINUTE_MS = 60_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def at(time_of_day: str, day: str = "2025-03-03") -> int:
    """Convert a UTC time on the given day to epoch milliseconds."""
    return (datetime.fromisoformat(f"{day}T{time_of_day}+00:00") - EPOCH) // timedelta(
        milliseconds=1
    )


def millis_to_datetime(millis: int) -> datetime:
    """Convert epoch milliseconds to a timezone-aware datetime."""
    return EPOCH + timedelta(milliseconds=millis)


def utc_datetime(time_of_day: str, day: str = "2025-03-03") -> datetime:
    """Convert a UTC time on the given day to a timezone-aware datetime."""
    return millis_to_datetime(at(time_of_day, day))


def reading(
    name: str = "north_gate",
    time: int = at("10:00"),
    speed: int = 60,
    free: int = 60,
    **fields,
) -> dict:
    """Build a flow reading row."""
    return {
        "ingested_at": time,
        "location_name": name,
        "query_lat": 30.0,
        "query_lon": 31.0,
        "segment_lat": None,
        "segment_lon": None,
        "frc": "FRC1",
        "current_speed_kmh": speed,
        "free_flow_speed_kmh": free,
        "current_travel_time": 100,
        "free_flow_travel_time": 100,
        "confidence": 1.0,
        "road_closed": False,
        "congestion_ratio": round(speed / free, 3) if free else None,
        "broker_time": millis_to_datetime(time + 500),
    } | fields


def sighting(time: int = at("10:00"), **fields) -> dict:
    """Build an incident sighting row."""
    return {
        "ingested_at": time,
        "bbox_name": "centre",
        "category": "Accident",
        "icon_category_id": 1,
        "magnitude": 2,
        "from_location": "First Street",
        "to_location": "Second Street",
        "delay_seconds": 90,
        "length_meters": 250,
        "road_numbers": None,
        "start_time": None,
        "end_time": None,
        "time_validity": "PRESENT",
        "probability_of_occurrence": None,
        "number_of_reports": None,
        "last_report_time": None,
        "lat": 30.0,
        "lon": 31.0,
        "broker_time": millis_to_datetime(time + 500),
    } | fields


def point(
    name: str = "north_gate",
    lat: float = 30.0,
    lon: float = 31.0,
    city: str | None = "aldon",
) -> dict:
    """Build a monitored point row."""
    return {"location_name": name, "lat": lat, "lon": lon, "city": city}


def box(
    name: str,
    south: float,
    west: float,
    north: float,
    east: float,
    city: str | None = "aldon",
) -> dict:
    """Build a monitored bounding box row."""
    return {
        "bbox_name": name,
        "min_lat": south,
        "min_lon": west,
        "max_lat": north,
        "max_lon": east,
        "city": city,
    }


def location_attributes(**fields) -> dict:
    """Return defaults for the eight location attributes, with optional overrides."""
    defaults = {
        "location_name": "A label",
        "city": "aldon",
        "governorate": None,
        "area_zone": "east",
    }
    return (
        defaults
        | {"road_type": "local", "frc": "FRC3", "lat": 30.0, "lon": 31.0}
        | fields
    )


def version(sk: int, key: str = "north_gate", number: int = 1, **fields) -> dict:
    """Build a location dimension row."""
    validity = {"valid_from": date(2024, 1, 1), "valid_to": None, "is_current": True}
    return {
        "location_sk": sk,
        "location_key": key,
        "version_number": number,
        **location_attributes(),
        **validity,
    } | fields


def location_change(change_id: int, key: str, day: date, **fields) -> dict:
    """Build a location change record."""
    return {
        "change_id": change_id,
        "location_key": key,
        "effective_date": day,
        **location_attributes(**fields),
    }


def category(sk: int, raw_name: str, **fields) -> dict:
    """Build a category dimension row."""
    names = {
        "category_key": raw_name.lower(),
        "category_raw": raw_name,
        "category_label_en": raw_name,
        "category_label_ar": None,
    }
    classification = {
        "category_group": "Hazard",
        "severity_level": "high",
        "severity_rank": 3,
        "causes_road_closure": False,
    }
    return {
        "category_sk": sk,
        "icon_category_id": None,
        **names,
        **classification,
    } | fields


def period(kind: str, first_date: str, last_date: str, name: str | None = None) -> dict:
    """Build a calendar period row."""
    date_range = {
        "first_date": date.fromisoformat(first_date),
        "last_date": date.fromisoformat(last_date),
    }
    return {"period_kind": kind, "period_name": name, **date_range}


def flow_response(
    body: dict | str | None,
    status: int | None = 200,
    name: str = "north_gate",
    time: int = at("10:00"),
) -> dict:
    """Build a raw flow API response row."""
    poll_metadata = {
        "ingested_at": time,
        "location_name": name,
        "query_lat": 30.0,
        "query_lon": 31.0,
    }
    return poll_metadata | {
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def incident_response(
    body: list | str | None, status: int | None = 200, time: int = at("10:00")
) -> dict:
    """Build a raw incident API response row. A list is serialized as the body's `incidents` array."""
    body_text = json.dumps({"incidents": body}) if isinstance(body, list) else body
    return {
        "ingested_at": time,
        "bbox_name": "centre",
        "http_status": status,
        "body": body_text,
    }


def message(topic: str, offset: int, value: bytes | None, **fields) -> dict:
    """Build a topic message row."""
    position = {"topic": topic, "partition_no": 0, "msg_offset": offset}
    broker_metadata = {
        "broker_time": millis_to_datetime(at("10:00")),
        "broker_time_type": 1,
    }
    return {
        **position,
        "msg_key": b"key",
        "msg_value": value,
        **broker_metadata,
    } | fields


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table using the named input table's schema."""
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name]))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def deliver(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Append rows as a new Parquet file in an input table's directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet")


def read_rows(data_dir: str | Path, name: str) -> list[dict]:
    """Read an input table's rows as dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic row order."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))),
        key=str,
    )


def drop_incident_key_columns(rows: list[tuple]) -> list[tuple]:
    """Drop the leading incident key columns from each row."""
    return [row[len(INCIDENT_KEY_COLUMNS) :] for row in rows]


def great_circle_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute great-circle distance from chord length, independently of the library's formula."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, ...]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_371_008.8
        * math.asin(min(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2, 1))
    )
