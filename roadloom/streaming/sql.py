"""DuckDB reference SQL for the output of each streaming query after all input has been processed."""

from roadloom.sql import (
    FINAL_WATERMARK,
    IDENTITY_COLUMNS,
    READINGS,
    SIGHTINGS,
    distance_metres,
    slot_to_timestamp,
    statement,
)

STREAM_SLIDING_CITY_WINDOWS = statement(
    READINGS,
    f"""
SELECT coalesce(city, 'unknown') AS city, {slot_to_timestamp("first_slot")} AS window_start,
       {slot_to_timestamp("first_slot + 4")} AS window_end, count(*) AS sample_count,
       count(*) FILTER (ratio < 0.5) AS slow_readings, count(*) FILTER (road_closed) AS closed_readings,
       avg(current_speed_kmh) AS avg_speed_kmh, avg(ratio) AS avg_congestion_ratio
FROM (SELECT *, unnest(range(slot - 3, slot + 1)) AS first_slot FROM readings)
     LEFT JOIN monitored_points USING (location_name)
WHERE (first_slot + 4) * 900000 <= {FINAL_WATERMARK} GROUP BY ALL""",
)

STREAM_INCIDENT_SESSIONS = statement(
    SIGHTINGS,
    f"""
spaced AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY {IDENTITY_COLUMNS} ORDER BY event_time) AS pause FROM sightings),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 40 MINUTE) OVER (PARTITION BY {IDENTITY_COLUMNS} ORDER BY event_time) AS session
    FROM spaced)""",
    f"""
SELECT {IDENTITY_COLUMNS}, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS sightings,
       max(delay_seconds) AS peak_delay_seconds, max(length_meters) AS peak_length_meters
FROM numbered GROUP BY {IDENTITY_COLUMNS}, session
HAVING max(event_time) + INTERVAL 40 MINUTE <= (SELECT max(event_time) - INTERVAL 2 MINUTE FROM sightings)""",
)

STREAM_FLOW_INCIDENT_JOIN = statement(
    READINGS,
    SIGHTINGS,
    """
slow AS (
    SELECT *, coalesce(segment_lat, query_lat) AS lat, coalesce(segment_lon, query_lon) AS lon,
           unnest([slot - 1, slot, slot + 1]) AS near_slot
    FROM readings WHERE congestion_ratio < 0.5)""",
    f"""
SELECT location_name, r.ingested_at AS reading_at, current_speed_kmh, bbox_name, s.ingested_at AS sighted_at, category,
       delay_seconds, {distance_metres("r", "s")} AS distance_m
FROM slow r JOIN sightings s ON s.slot = near_slot
WHERE abs(r.ingested_at - s.ingested_at) <= 900000 AND distance_m <= 500""",
)

STREAM_LIVE_LOCATION_STATUS = statement(
    READINGS,
    """
SELECT location_name, ingested_at, current_speed_kmh, ratio AS congestion_ratio, level AS congestion_level,
       count(*) OVER (PARTITION BY location_name) AS readings_seen
FROM readings
QUALIFY row_number() OVER (
    PARTITION BY location_name ORDER BY ingested_at DESC, current_speed_kmh, ratio, road_closed) = 1""",
)

STREAM_CONGESTION_ALERTS = statement(
    READINGS,
    """
polls AS (SELECT location_name, ingested_at, min(ratio) AS ratio FROM readings GROUP BY ALL),
marked AS (
    SELECT *, count(*) FILTER (ratio < 0.5) OVER (by_location ORDER BY ingested_at ROWS 2 PRECEDING) = 3 AS is_third,
           min(ingested_at) FILTER (ratio >= 0.75) OVER (by_location ORDER BY ingested_at DESC) AS cleared_at
    FROM polls WINDOW by_location AS (PARTITION BY location_name)),
alerting AS (
    SELECT *, min(ingested_at) FILTER (is_third) OVER (PARTITION BY location_name, cleared_at) AS raised_at
    FROM marked QUALIFY ingested_at >= raised_at AND ingested_at IS DISTINCT FROM cleared_at)""",
    """
SELECT location_name, raised_at, cleared_at, count(*) AS alert_polls, min(ratio) AS lowest_ratio
FROM alerting GROUP BY ALL""",
)

STREAM_SILENT_LOCATIONS = statement(
    READINGS,
    """
heard AS (
    SELECT *, lead(seen) OVER (PARTITION BY location_name ORDER BY seen) AS seen_next
    FROM (SELECT DISTINCT location_name, floor(ingested_at / 1000)::BIGINT * 1000 AS seen FROM readings))""",
    f"""
SELECT location_name, epoch_ms(seen) AS last_seen, epoch_ms(seen_next) AS resumed_at,
       (seen_next - seen) // 1000 AS silent_seconds
FROM heard WHERE coalesce(seen_next, {FINAL_WATERMARK}) - seen > 45 * 60000""",
)
