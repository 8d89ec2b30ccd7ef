"""Shared SQL fragments for the `sql` module in each package.

Those modules define each query's result in plain DuckDB SQL over the input tables, without optimizing for scale.
They document the query semantics and serve as the reference implementations for testing the Spark jobs.
"""

IDENTITY_COLUMNS = "category, from_location, to_location, start_time, lat, lon"
IN_CALENDAR = "BETWEEN DATE '2024-01-01' AND DATE '2026-12-31'"
IN_SMALLINT = "BETWEEN -32768 AND 32767"


def statement(*parts: str) -> str:
    """Build a query from CTEs followed by the query body. Duplicate CTEs are included only once."""
    *ctes, body = dict.fromkeys(part.strip() for part in parts)
    return "WITH RECURSIVE\n" + ",\n".join(ctes) + "\n" + body


def slot_to_timestamp(slot: str) -> str:
    """Return SQL for the start timestamp of a 15-minute slot."""
    return f"epoch_ms(({slot}) * 900000)"


def millis_to_timestamp(millis: str) -> str:
    """Return SQL that converts epoch milliseconds to a timestamp, floored to seconds."""
    return f"epoch_ms(floor({millis} / 1000)::BIGINT * 1000)"


def date_key(date_expr: str) -> str:
    """Return SQL that converts a date to a YYYYMMDD integer key."""
    return f"strftime({date_expr}, '%Y%m%d')::INT"


def time_band(hour: str) -> str:
    """Return SQL that maps an hour to its time-of-day band."""
    return (
        f"CASE WHEN {hour} <= 4 THEN 'overnight' WHEN {hour} BETWEEN 7 AND 9 THEN 'peak_am'"
        f" WHEN {hour} BETWEEN 16 AND 19 THEN 'peak_pm' ELSE 'off_peak' END"
    )


def has_valid_position(alias: str) -> str:
    """Return a SQL predicate that checks that latitude and longitude are in range."""
    return f"({alias}.lat BETWEEN -90 AND 90 AND {alias}.lon BETWEEN -180 AND 180)"


def distance_metres(a: str, b: str) -> str:
    """Return SQL for the great-circle distance between two rows, or null if either position is invalid."""
    haversine = (
        f"pow(sin(radians({b}.lat - {a}.lat) / 2), 2)"
        f" + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)"
    )
    return f"CASE WHEN {has_valid_position(a)} AND {has_valid_position(b)} THEN 2 * 6371008.8 * asin(sqrt(least({haversine}, 1))) END"


def qualified_identity(alias: str) -> str:
    """Return the incident identity columns qualified with a table alias."""
    return ", ".join(f"{alias}.{name}" for name in IDENTITY_COLUMNS.split(", "))


def components(nodes: str, edges: str) -> str:
    """Build the connected components CTE `components(id, component)` from nodes (`id`) and symmetric edges (`a`, `b`)."""
    return f"""
reached(id, origin) AS (
    SELECT id, id FROM {nodes} WHERE id NOT IN (SELECT a FROM {edges} WHERE b < a)
    UNION SELECT b, origin FROM reached JOIN {edges} ON a = id),
components AS (SELECT id, min(origin) AS component FROM reached GROUP BY id)"""


def readings_cte(table: str) -> str:
    """Build the `readings` CTE: flow records with derived time columns, congestion ratio and level."""
    return f"""
readings AS (
    SELECT *, floor(ingested_at / 900000)::BIGINT AS slot, epoch_ms(ingested_at)::DATE AS event_date,
           hour(epoch_ms(ingested_at)) AS hour, {time_band("hour")} AS time_band,
           coalesce(congestion_ratio::DOUBLE, 1) AS ratio,
           CASE WHEN road_closed THEN 'road_closed' WHEN ratio >= 0.95 THEN 'free_flow'
                WHEN ratio >= 0.75 THEN 'light' WHEN ratio >= 0.5 THEN 'moderate' ELSE 'heavy' END AS level
    FROM {table})"""


def sightings_cte(table: str) -> str:
    """Build the `sightings` CTE: incident records with derived time columns and labels."""
    return f"""
sightings AS (
    SELECT *, floor(ingested_at / 900000)::BIGINT AS slot, epoch_ms(ingested_at)::DATE AS event_date,
           {millis_to_timestamp("ingested_at")} AS event_time, lower(category) = 'road closed' AS is_road_closure,
           CASE magnitude WHEN 1 THEN 'Minor' WHEN 2 THEN 'Moderate' WHEN 3 THEN 'Major'
                WHEN 4 THEN 'Undefined' ELSE 'Unknown' END AS magnitude_label,
           {_parse_timestamp("start_time")} AS start_time_parsed, {_parse_timestamp("end_time")} AS end_time_parsed,
           start_time_parsed IS NULL OR end_time_parsed IS NULL
               OR event_time BETWEEN start_time_parsed AND end_time_parsed AS is_active
    FROM {table})"""


def _parse_timestamp(column: str) -> str:
    with_tz = rf"trim({column}) || CASE WHEN regexp_matches(trim({column}), ':.*[Z+-]') THEN '' ELSE 'Z' END"
    return rf"CASE WHEN trim({column}) ~ '\d{{4}}-.*' THEN make_timestamp(epoch_us(try_cast({with_tz} AS TIMESTAMPTZ))) END"


READINGS = readings_cte("flow_readings")
SIGHTINGS = sightings_cte("incident_sightings")

WINDOWS = f"""
windows AS (
    SELECT location_name, slot, event_date, time_band, coalesce(city, 'unknown') AS city,
           {slot_to_timestamp("slot")} AS window_start, count(*) AS sample_count, avg(current_speed_kmh) AS speed,
           avg(ratio) AS ratio, bool_or(road_closed) AS any_closed, first(level ORDER BY ingested_at, level) AS level,
           first(frc ORDER BY ingested_at, frc) AS frc, bool_and(current_speed_kmh {IN_SMALLINT}) AS speeds_fit
    FROM readings LEFT JOIN monitored_points USING (location_name) GROUP BY ALL)"""

# In epoch milliseconds.
FINAL_WATERMARK = (
    "(SELECT floor(max(ingested_at) / 1000)::BIGINT * 1000 - 120000 FROM readings)"
)

INCIDENTS = f"""
incidents AS (
    SELECT {IDENTITY_COLUMNS}, count(*) AS sightings, min(ingested_at) AS first_at, max(ingested_at) AS last_at,
           min(slot) AS first_slot, max(slot) AS last_slot, count(DISTINCT slot) AS slots,
           max(delay_seconds) AS peak_delay, max(slot) = (SELECT max(slot) FROM sightings) AS is_ongoing
    FROM sightings GROUP BY {IDENTITY_COLUMNS})"""

CURRENT_VERSIONS = """
current_versions AS (
    SELECT * FROM location_versions WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY version_number DESC, location_sk DESC) = 1)"""

NEAREST = f"""
nearest AS (
    SELECT i.lat, i.lon, location_key, location_sk, {distance_metres("i", "v")} AS distance_m
    FROM (SELECT DISTINCT lat, lon FROM sightings) i JOIN current_versions v ON {distance_metres("i", "v")} <= 2000
    QUALIFY row_number() OVER (PARTITION BY i.lat, i.lon ORDER BY distance_m, location_key) = 1)"""

LATEST_FIRST = "ingested_at DESC, bbox_name, magnitude DESC, delay_seconds DESC, length_meters DESC"
