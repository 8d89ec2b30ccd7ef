"""DuckDB reference SQL for the spatial analyses. Brute-force pairwise comparison independently validates the grid joins."""

from roadloom.sql import (
    CURRENT_VERSIONS,
    IDENTITY_COLUMNS,
    INCIDENTS,
    NEAREST,
    READINGS,
    SIGHTINGS,
    WINDOWS,
    components,
    date_key,
    qualified_identity,
    distance_metres,
    has_valid_position,
    slot_to_timestamp,
    statement,
)

INCIDENTS_IN_BOXES = f"""
SELECT {IDENTITY_COLUMNS}, b.bbox_name, coalesce(city, 'unknown') AS city, bool_or(s.bbox_name = b.bbox_name) AS reported_by_box
FROM incident_sightings s JOIN monitored_boxes b ON lat BETWEEN min_lat AND max_lat AND lon BETWEEN min_lon AND max_lon
GROUP BY ALL"""

POINT_BOX_COVERAGE = statement(
    """
held AS (
    SELECT p.city, count(bbox_name) AS boxes FROM monitored_points p
    LEFT JOIN monitored_boxes ON lat BETWEEN min_lat AND max_lat AND lon BETWEEN min_lon AND max_lon
    GROUP BY location_name, p.city)""",
    """
SELECT coalesce(city, 'unknown') AS city, count(*) AS points, count(*) FILTER (boxes = 0) AS uncovered_points,
       count(*) FILTER (boxes > 1) AS overlapped_points, avg(boxes) AS avg_boxes
FROM held GROUP BY 1""",
)

INCIDENTS_WITHIN_RADIUS = statement(
    SIGHTINGS,
    INCIDENTS,
    CURRENT_VERSIONS,
    f"""
SELECT {qualified_identity("i")}, location_key, location_sk, {distance_metres("i", "v")} AS distance_m
FROM incidents i JOIN current_versions v ON {distance_metres("i", "v")} <= 1000""",
)

NEAREST_LOCATION = statement(
    SIGHTINGS,
    INCIDENTS,
    CURRENT_VERSIONS,
    NEAREST,
    f"""
SELECT {IDENTITY_COLUMNS}, location_key, location_sk, distance_m, sightings
FROM incidents LEFT JOIN nearest USING (lat, lon)""",
)

DAILY_LOCATION_INCIDENTS = statement(
    SIGHTINGS,
    CURRENT_VERSIONS,
    NEAREST,
    f"""
days AS (
    SELECT {IDENTITY_COLUMNS}, event_date, is_road_closure, count(*) AS n, max(delay_seconds) AS peak FROM sightings
           GROUP BY ALL)""",
    f"""
SELECT {date_key("event_date")} AS date_key, location_key, count(*) AS incidents,
       count(*) FILTER (is_road_closure) AS closures, sum(n)::BIGINT AS sightings,
       sum(peak)::BIGINT AS total_peak_delay_seconds
FROM days LEFT JOIN nearest USING (lat, lon) GROUP BY ALL""",
)

MONITORING_BLIND_SPOTS = statement(
    SIGHTINGS,
    INCIDENTS,
    f"""
SELECT floor(lat * 100)::BIGINT AS cell_y, floor(lon * 100)::BIGINT AS cell_x, count(*) AS unwatched_incidents,
       sum(peak_delay)::BIGINT AS total_peak_delay_seconds, avg(lat) AS center_lat, avg(lon) AS center_lon
FROM incidents i WHERE {has_valid_position("i")} AND NOT EXISTS (FROM monitored_points p WHERE {distance_metres("i", "p")} <= 500)
GROUP BY ALL""",
)

SECONDARY_INCIDENTS = statement(
    SIGHTINGS,
    INCIDENTS,
    f"""
SELECT {qualified_identity("a")}, a.first_at AS first_ingested_at, count(f.first_at) AS followers,
       count(*) FILTER (f.category = 'Accident') AS follower_accidents, min({distance_metres("a", "f")}) AS nearest_follower_m,
       min(f.first_at - a.first_at) / 60000 AS first_follower_minutes
FROM incidents a LEFT JOIN incidents f ON f.first_at - a.first_at BETWEEN 1 AND 3600000 AND {distance_metres("a", "f")} <= 500
WHERE a.category = 'Accident' GROUP BY ALL""",
)

INCIDENT_FLOW_IMPACT = statement(
    READINGS,
    SIGHTINGS,
    INCIDENTS,
    f"""
pairs AS MATERIALIZED (
    SELECT i.*, location_name, {distance_metres("i", "p")} AS distance_m
    FROM incidents i JOIN monitored_points p ON {distance_metres("i", "p")} <= 500)""",
    f"""
SELECT {IDENTITY_COLUMNS}, location_name, distance_m, avg(ratio) FILTER (slot < first_slot) AS ratio_before,
       avg(ratio) FILTER (slot BETWEEN first_slot AND last_slot) AS ratio_during,
       avg(ratio) FILTER (slot > last_slot) AS ratio_after,
       count(*) FILTER (slot BETWEEN first_slot AND last_slot) AS readings_during
FROM pairs JOIN readings USING (location_name) WHERE slot BETWEEN first_slot - 4 AND last_slot + 4
GROUP BY ALL HAVING readings_during > 0""",
)

UNEXPLAINED_CONGESTION = statement(
    READINGS,
    WINDOWS,
    SIGHTINGS,
    f"""
causes AS MATERIALIZED (
    SELECT DISTINCT location_name, slot FROM sightings s JOIN monitored_points p ON {distance_metres("s", "p")} <= 1000
    WHERE category <> 'Jam'),
congested AS (
    SELECT location_name,
           EXISTS (FROM causes c WHERE c.location_name = w.location_name AND abs(c.slot - w.slot) <= 1) AS explained
    FROM windows w JOIN monitored_points USING (location_name) WHERE ratio < 0.5)""",
    """
SELECT location_name, count(*) AS congested_windows, count(*) FILTER (explained) AS explained_windows,
       count(*) FILTER (NOT explained) AS unexplained_windows, avg((NOT explained)::INT) AS unexplained_share
FROM congested GROUP BY ALL""",
)

CLOSURE_CROSS_CHECK = statement(
    READINGS,
    SIGHTINGS,
    f"""
reported AS MATERIALIZED (
    SELECT DISTINCT location_name, slot FROM sightings s JOIN monitored_points p ON {distance_metres("s", "p")} <= 500
    WHERE is_road_closure),
compared AS (
    SELECT location_name, slot, reported.slot IS NOT NULL AS is_reported,
           bool_or(road_closed) AS is_flagged
    FROM readings JOIN monitored_points USING (location_name) LEFT JOIN reported USING (location_name, slot)
    GROUP BY ALL)""",
    """
SELECT location_name, count(*) FILTER (is_flagged AND is_reported) AS confirmed_windows,
       count(*) FILTER (NOT is_reported) AS flow_only_windows, count(*) FILTER (NOT is_flagged) AS incident_only_windows
FROM compared WHERE is_flagged OR is_reported GROUP BY ALL""",
)

_NEIGHBOURS = f"""
neighbours AS MATERIALIZED (
    SELECT a.location_name AS leader, b.location_name AS follower, {distance_metres("a", "b")} AS distance_m
    FROM monitored_points a JOIN monitored_points b
        ON a.location_name = b.location_name OR {distance_metres("a", "b")} <= 1000)"""

CONGESTION_PROPAGATION = statement(
    READINGS,
    WINDOWS,
    _NEIGHBOURS,
    """
SELECT leader, follower, (15 * shift)::INT AS lag_minutes, distance_m, count(*) AS paired_windows,
       if(count(DISTINCT a.ratio) > 1 AND count(DISTINCT b.ratio) > 1, corr(a.ratio, b.ratio), NULL) AS correlation
FROM neighbours JOIN (SELECT *, unnest(range(5)) AS shift FROM windows) a ON a.location_name = leader
     JOIN windows b ON b.location_name = follower AND b.slot = a.slot + shift
WHERE leader <> follower GROUP BY ALL HAVING count(*) >= 12""",
)

INCIDENT_HOTSPOT_CLUSTERS = statement(
    SIGHTINGS,
    INCIDENTS,
    f"""
placed AS (SELECT *, floor(lat * 200)::BIGINT AS y, floor(lon * 200)::BIGINT AS x FROM incidents i
    WHERE {has_valid_position("i")}),
dense AS (SELECT y, x, row_number() OVER (ORDER BY y, x) AS id FROM placed GROUP BY y, x HAVING count(*) >= 3),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b FROM dense a JOIN dense b ON abs(a.y - b.y) <= 1 AND abs(a.x - b.x) <= 1)""",
    components("dense", "links"),
    """
SELECT arg_min(y, id) AS anchor_y, arg_min(x, id) AS anchor_x, count(DISTINCT id) AS cells, count(*) AS incidents,
       avg(lat) AS center_lat, avg(lon) AS center_lon
FROM placed JOIN dense USING (y, x) JOIN components USING (id) GROUP BY component""",
)

CONGESTION_CLUSTERS = statement(
    READINGS,
    WINDOWS,
    _NEIGHBOURS,
    """
congested AS MATERIALIZED (
    SELECT location_name, slot, ratio, row_number() OVER (ORDER BY slot, location_name) AS id
    FROM windows JOIN monitored_points USING (location_name) WHERE ratio < 0.5),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b
    FROM congested a JOIN neighbours ON leader = a.location_name
         JOIN congested b ON follower = b.location_name AND abs(a.slot - b.slot) <= 1)""",
    components("congested", "links"),
    f"""
SELECT arg_min(location_name, id) AS origin_location, {slot_to_timestamp("min(slot)")} AS jam_start,
       {slot_to_timestamp("max(slot) + 1")} AS jam_end, count(*) AS window_count, count(DISTINCT location_name) AS locations,
       min(ratio) AS lowest_ratio
FROM congested JOIN components USING (id) GROUP BY component""",
)

INCIDENT_IDENTITY_RESOLUTION = statement(
    SIGHTINGS,
    f"""
marks AS MATERIALIZED (
    SELECT category, slot, lat, lon, count(*) AS n, max(delay_seconds) AS peak,
           row_number() OVER (ORDER BY category, slot, lat, lon) AS id
    FROM sightings s WHERE {has_valid_position("s")} GROUP BY category, slot, lat, lon),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b
    FROM (SELECT *, unnest(range(slot - 2, slot + 3)) AS near_slot FROM marks) a
         JOIN marks b ON a.category = b.category AND b.slot = near_slot AND {distance_metres("a", "b")} <= 200)""",
    components("marks", "links"),
    f"""
SELECT category, {slot_to_timestamp("min(slot)")} AS first_slot, arg_min(lat, id) AS first_lat, arg_min(lon, id) AS first_lon,
       {slot_to_timestamp("max(slot)")} AS last_slot, count(DISTINCT (lat, lon)) AS positions, sum(n)::BIGINT AS sightings,
       max(peak) AS peak_delay_seconds
FROM marks JOIN components USING (id) GROUP BY component, category""",
)
