"""DuckDB SQL implementations of the incident reports."""

from roadloom.sql import (
    IDENTITY_COLUMNS,
    INCIDENTS,
    LATEST_FIRST,
    SIGHTINGS,
    has_valid_position,
    slot_to_timestamp,
    statement,
    millis_to_timestamp,
)

DEDUPE_INCIDENTS = statement(
    SIGHTINGS,
    f"""
SELECT {IDENTITY_COLUMNS}, {slot_to_timestamp("slot")} AS slot_start, ingested_at, bbox_name, magnitude, delay_seconds, length_meters,
       count(*) OVER copies AS sightings, count(DISTINCT bbox_name) OVER copies AS boxes
FROM sightings WINDOW copies AS (PARTITION BY {IDENTITY_COLUMNS}, slot)
QUALIFY row_number() OVER (copies ORDER BY {LATEST_FIRST}) = 1""",
)

INCIDENT_LIFECYCLES = statement(
    SIGHTINGS,
    f"""
SELECT {IDENTITY_COLUMNS}, {millis_to_timestamp("min(ingested_at)")} AS first_seen, {millis_to_timestamp("max(ingested_at)")} AS last_seen,
       count(*) AS sightings, count(DISTINCT slot) AS slots_seen, count(DISTINCT bbox_name) AS boxes,
       max(delay_seconds) AS peak_delay_seconds, max(length_meters) AS peak_length_meters,
       first(magnitude ORDER BY ingested_at, magnitude DESC) AS first_magnitude,
       last(magnitude ORDER BY ingested_at, magnitude) AS last_magnitude,
       max(slot) = (SELECT max(slot) FROM sightings) AS is_ongoing
FROM sightings GROUP BY {IDENTITY_COLUMNS}""",
)

INCIDENT_CHANGE_LOG = statement(
    SIGHTINGS,
    f"""
slots AS (SELECT {IDENTITY_COLUMNS}, slot, last(magnitude ORDER BY ingested_at, magnitude) AS grade FROM sightings
    GROUP BY ALL),
steps AS (
    SELECT *, lag(grade) OVER in_time AS earlier, lead(slot) OVER in_time IS NULL AS is_last
    FROM slots WINDOW in_time AS (PARTITION BY {IDENTITY_COLUMNS} ORDER BY slot))""",
    f"""
SELECT {IDENTITY_COLUMNS}, {slot_to_timestamp("slot")} AS slot_start,
       CASE WHEN earlier IS NULL THEN 'appeared' WHEN least(earlier, grade) < 1 OR greatest(earlier, grade) > 3
            THEN 'regraded' WHEN grade > earlier THEN 'escalated' ELSE 'eased' END AS change_kind,
       earlier AS old_magnitude, grade AS new_magnitude
FROM steps WHERE earlier IS DISTINCT FROM grade
UNION ALL
SELECT {IDENTITY_COLUMNS}, {slot_to_timestamp("slot + 1")}, 'cleared', grade, NULL
FROM steps WHERE is_last AND slot < (SELECT max(slot) FROM sightings)""",
)

ACTIVE_INCIDENTS = statement(
    SIGHTINGS,
    f"""
SELECT {IDENTITY_COLUMNS}, {slot_to_timestamp("slot")} AS slot_start, bbox_name, magnitude, delay_seconds, length_meters,
       severity_level, is_road_closure
FROM sightings LEFT JOIN incident_categories ON category_raw = category
WHERE is_active AND slot = (SELECT max(slot) FROM sightings)
QUALIFY row_number() OVER (PARTITION BY {IDENTITY_COLUMNS} ORDER BY {LATEST_FIRST}) = 1""",
)

INCIDENT_BREAKDOWN = statement(
    SIGHTINGS,
    f"""
SELECT category, magnitude_label, category_group, severity_level, count(*) AS sightings,
       count(DISTINCT struct_pack({IDENTITY_COLUMNS})) AS incidents, avg(delay_seconds) AS avg_delay_seconds,
       max(delay_seconds) AS max_delay_seconds, avg(length_meters) AS avg_length_meters
FROM sightings LEFT JOIN incident_categories ON category_raw = category GROUP BY ALL""",
)

INCIDENT_CLEARANCE_TIMES = statement(
    SIGHTINGS,
    INCIDENTS,
    """
SELECT category, count(observed) AS cleared_incidents, count(*) FILTER (is_ongoing) AS ongoing_incidents,
       avg(observed) AS mean_minutes, quantile_cont(observed, 0.5) AS median_minutes,
       quantile_cont(observed, 0.9) AS p90_minutes, avg((observed <= 60)::INT) AS within_hour_share
FROM (SELECT *, if(is_ongoing, NULL, 15 * slots) AS observed FROM incidents) GROUP BY ALL""",
)

ROAD_NUMBER_IMPACT = statement(
    SIGHTINGS,
    f"""
mentions AS (SELECT *, trim(unnest(string_split(road_numbers, ',')), ' ') AS road_number FROM sightings),
peaks AS (
    SELECT *, row_number() OVER (PARTITION BY road_number, {IDENTITY_COLUMNS} ORDER BY delay_seconds DESC) = 1 AS is_peak
    FROM mentions WHERE road_number <> '')""",
    """
SELECT road_number, count(*) FILTER (is_peak) AS incidents, count(*) FILTER (is_peak AND is_road_closure) AS closures,
       count(DISTINCT slot) AS affected_slots, (sum(delay_seconds) FILTER (is_peak))::BIGINT AS total_peak_delay_seconds
FROM peaks GROUP BY ALL""",
)

BOX_REDUNDANCY_REPORT = f"""
SELECT bbox_name, count(*) AS incidents, count(*) FILTER (boxes = 1) AS exclusive_incidents,
       avg((boxes > 1)::INT) AS redundant_share
FROM (SELECT bbox_name, count(*) OVER (PARTITION BY {IDENTITY_COLUMNS}) AS boxes
      FROM incident_sightings GROUP BY bbox_name, {IDENTITY_COLUMNS})
GROUP BY ALL"""

INCIDENT_HEATMAP = statement(
    SIGHTINGS,
    INCIDENTS,
    f"""
placed AS (
    SELECT *, floor(lat * k)::BIGINT AS cell_y, floor(lon * k)::BIGINT AS cell_x,
           count(*) OVER (PARTITION BY k, floor(lat * k), floor(lon * k), category) AS alike
    FROM (SELECT *, unnest([10, 100, 1000]) AS k FROM incidents i WHERE {has_valid_position("i")}))""",
    """
SELECT k AS cells_per_degree, cell_y, cell_x, count(*) AS incidents, sum(slots)::BIGINT AS incident_slots,
       sum(peak_delay)::BIGINT AS total_peak_delay_seconds,
       first(category ORDER BY alike DESC, category) AS top_category
FROM placed GROUP BY ALL""",
)

ANNOUNCED_END_ACCURACY = statement(
    SIGHTINGS,
    f"""
announced AS (
    SELECT category, max(slot) AS last_slot, count(DISTINCT epoch_ms(end_time_parsed)) AS ends,
           first(end_time_parsed ORDER BY ingested_at, end_time_parsed) FILTER (end_time_parsed IS NOT NULL) AS due
    FROM sightings GROUP BY {IDENTITY_COLUMNS}),
timed AS (
    SELECT *, 15 * (last_slot - floor(epoch(due) / 900)) AS overrun
    FROM announced WHERE ends > 0 AND last_slot < (SELECT max(slot) FROM sightings))""",
    """
SELECT category, count(*) AS incidents, count(*) FILTER (ends > 1) AS revised_incidents,
       avg((abs(overrun) <= 15)::INT) AS on_time_share, quantile_cont(overrun, 0.5) AS median_overrun_minutes,
       quantile_cont(overrun, 0.9) AS p90_overrun_minutes
FROM timed GROUP BY category""",
)
