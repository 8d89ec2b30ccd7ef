"""DuckDB SQL equivalents of the data quality checks."""

from roadloom.sql import (
    CURRENT_VERSIONS,
    FINAL_WATERMARK,
    IDENTITY_COLUMNS,
    IN_CALENDAR,
    IN_SMALLINT,
    READINGS,
    SIGHTINGS,
    WINDOWS,
    distance_metres,
    statement,
)

CHECK_ROW_CONSTRAINTS = statement(
    READINGS,
    WINDOWS,
    SIGHTINGS,
    f"""
candidates AS (
    SELECT 'fact_traffic_flow' AS fact_table, location_name AS source_name, window_start AS window_start_utc,
           concat_ws(',', if(sample_count > 32767, 'count_overflow', NULL),
                     if(event_date NOT {IN_CALENDAR}, 'date_missing', NULL), if(length(frc) > 5, 'frc_too_long', NULL),
                     if(speeds_fit, NULL, 'speed_overflow')) AS broken_rules
    FROM windows
    UNION ALL
    SELECT 'fact_incidents', bbox_name, event_time,
           concat_ws(',', if(event_date NOT {IN_CALENDAR}, 'date_missing', NULL),
                     if(magnitude NOT {IN_SMALLINT}, 'magnitude_overflow', NULL),
                     if(length(road_numbers) > 100, 'roads_too_long', NULL))
    FROM sightings)""",
    "SELECT * FROM candidates WHERE broken_rules <> ''",
)


def _key_check_sql(check_name: str, from_clause: str, key_columns: str) -> str:
    key_not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in key_columns.split(", ")
    )
    return f"""
SELECT '{check_name}' AS check_name, coalesce(sum(n), 0)::BIGINT AS rows_checked,
       coalesce(sum(n) FILTER (NOT is_whole), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (is_whole AND n > 1) AS duplicate_keys,
       coalesce(sum(n - 1) FILTER (is_whole), 0)::BIGINT AS surplus_rows,
       coalesce(max(n) FILTER (is_whole), 0) AS max_occurrences
FROM (SELECT {key_not_null} AS is_whole, count(*) AS n FROM {from_clause} GROUP BY {key_columns})"""


CHECK_UNIQUE_KEYS = "\nUNION ALL".join(
    [
        _key_check_sql("reading", "flow_readings", "location_name, ingested_at"),
        _key_check_sql(
            "sighting",
            "incident_sightings",
            f"bbox_name, ingested_at, {IDENTITY_COLUMNS}",
        ),
        _key_check_sql(
            "location_version", "location_versions", "location_key, version_number"
        ),
        _key_check_sql(
            "current_location", "location_versions WHERE is_current", "location_key"
        ),
    ]
)

CHECK_FOREIGN_KEYS = statement(
    READINGS,
    SIGHTINGS,
    CURRENT_VERSIONS,
    f"""
orphans(link_name, missing_value, ingested_at) AS (
    SELECT 'flow_date', event_date::VARCHAR, ingested_at FROM readings WHERE event_date NOT {IN_CALENDAR}
    UNION ALL SELECT 'incident_date', event_date::VARCHAR, ingested_at FROM sightings WHERE event_date NOT {IN_CALENDAR}
    UNION ALL SELECT 'flow_location', location_name, ingested_at FROM readings
              WHERE location_name NOT IN (SELECT location_key FROM current_versions)
    UNION ALL SELECT 'incident_location', bbox_name, ingested_at FROM sightings
              WHERE bbox_name NOT IN (SELECT location_key FROM current_versions)
    UNION ALL SELECT 'incident_category', category, ingested_at FROM sightings
              WHERE category NOT IN (SELECT category_raw FROM incident_categories))""",
    """
SELECT link_name, missing_value, count(*) AS row_count, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at
FROM orphans GROUP BY ALL""",
)

LOCATION_HISTORY_AUDIT = statement(
    """
ordered AS (
    SELECT *, coalesce(lag(version_number) OVER history, 0) AS previous, lead(valid_from) OVER history AS next_from,
           row_number() OVER history = 1 AS is_first,
           count(*) FILTER (is_current) OVER (PARTITION BY location_key) AS current_rows
    FROM location_versions WINDOW history AS (PARTITION BY location_key ORDER BY version_number, location_sk)),
faults AS (
    SELECT location_key, unnest([
        if(is_first AND current_rows = 0, 'no_current', NULL),
        if(is_current AND current_rows > 1, 'many_current', NULL),
        if(version_number <> previous + 1, 'version_gap', NULL), if(valid_to <= valid_from, 'empty_range', NULL),
        if(next_from IS NOT NULL AND coalesce(valid_to > next_from, true), 'overlap', NULL),
        if(valid_to < next_from, 'date_gap', NULL),
        if(is_current <> (valid_to IS NULL), 'flag_mismatch', NULL)]) AS fault
    FROM ordered)""",
    "SELECT location_key, fault, count(*) AS occurrences FROM faults WHERE fault IS NOT NULL GROUP BY ALL",
)

LOCATION_CONFIG_DRIFT = statement(
    CURRENT_VERSIONS,
    """
polled AS (SELECT location_name, count(*) AS n, max(ingested_at) AS last_ingested_at FROM flow_readings GROUP BY ALL),
known AS (
    SELECT location_name AS name FROM monitored_points
    UNION SELECT location_name FROM polled UNION SELECT location_key FROM current_versions)""",
    f"""
SELECT name AS location_name, p.location_name IS NOT NULL AS is_configured,
       location_key IS NOT NULL AS has_current_version, coalesce(n, 0) AS readings, last_ingested_at,
       {distance_metres("p", "v")} AS offset_m
FROM known LEFT JOIN monitored_points p ON p.location_name = name LEFT JOIN current_versions v ON location_key = name
     LEFT JOIN polled ON polled.location_name = name""",
)

FLOW_QUALITY_PROFILE = statement(
    READINGS,
    """
spaced AS (
    SELECT *, greatest(slot - lag(slot) OVER (PARTITION BY location_name, event_date ORDER BY slot) - 1, 0) AS gap
    FROM readings)""",
    """
SELECT location_name, event_date, count(*) AS readings, count(*) - count(DISTINCT ingested_at) AS repeated_polls,
       count(*) FILTER (free_flow_speed_kmh <= 0) AS no_free_flow,
       count(*) FILTER (segment_lat IS NULL OR segment_lon IS NULL) AS no_geometry,
       count(*) FILTER (confidence < 0.5) AS low_confidence,
       count(*) FILTER (current_speed_kmh < 0 OR current_speed_kmh > 250) AS implausible_speed,
       count(*) FILTER (epoch_us(broker_time) - ingested_at * 1000 > 120000000) AS late_arrivals,
       count(DISTINCT slot) AS covered_slots, sum(gap)::BIGINT AS missed_slots, max(gap) AS longest_gap_slots
FROM spaced GROUP BY ALL""",
)

LAYER_RECONCILIATION = statement(
    READINGS,
    WINDOWS,
    CURRENT_VERSIONS,
    f"""
fates AS (
    SELECT *, location_name IN (SELECT location_key FROM current_versions) AS is_located,
           CASE WHEN (slot + 1) * 900000 > {FINAL_WATERMARK} THEN 'open'
                WHEN event_date {IN_CALENDAR} AND speeds_fit AND sample_count <= 32767 AND length(frc) <= 5 THEN 'gold'
                ELSE 'rejected' END AS fate
    FROM windows)""",
    """
SELECT event_date, sum(sample_count)::BIGINT AS bronze_rows, count(*) FILTER (fate <> 'open') AS silver_windows,
       count(*) FILTER (fate = 'gold') AS gold_windows,
       count(*) FILTER (fate = 'gold' AND NOT is_located) AS unlocated_windows,
       sum(if(fate = 'open', sample_count, 0))::BIGINT AS open_samples,
       sum(if(fate = 'rejected', sample_count, 0))::BIGINT AS rejected_samples,
       sum(if(fate = 'gold', sample_count, 0))::BIGINT AS gold_samples
FROM fates GROUP BY ALL""",
)

WATERMARK_LOSS_AUDIT = statement(
    READINGS,
    """
arrived AS (
    SELECT *, max(floor(ingested_at / 1000)) OVER (
                  ORDER BY floor(epoch(broker_time) / 900) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM readings),
trials AS (
    SELECT delay_minutes, event_date, location_name, slot, count(*) AS n,
           count(*) FILTER ((slot + 1) * 900 <= newest - delay_minutes * 60) AS lost
    FROM (SELECT *, unnest([2, 15, 60, 1440]) AS delay_minutes FROM arrived) GROUP BY ALL)""",
    """
SELECT delay_minutes, event_date, sum(n)::BIGINT AS readings, sum(lost)::BIGINT AS lost_readings,
       count(*) FILTER (lost > 0) AS damaged_windows, count(*) FILTER (lost = n) AS vanished_windows
FROM trials GROUP BY ALL""",
)
