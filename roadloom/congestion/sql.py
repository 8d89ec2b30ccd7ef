"""DuckDB SQL equivalents of the congestion reports."""

from roadloom.sql import (
    CURRENT_VERSIONS,
    READINGS,
    WINDOWS,
    date_key,
    slot_to_timestamp,
    statement,
)
from roadloom.warehouse.sql import periods_covering_day

LATEST_FLOW_BY_LOCATION = statement(
    READINGS,
    WINDOWS,
    CURRENT_VERSIONS,
    "newest AS (SELECT * FROM windows QUALIFY slot = max(slot) OVER (PARTITION BY location_name))",
    """
SELECT location_key, v.location_name AS location_label, v.city, lat, lon, window_start, sample_count,
       speed AS avg_speed_kmh, ratio AS avg_congestion_ratio,
       (row_number() OVER (PARTITION BY v.city ORDER BY ratio, location_key))::INT AS worst_rank
FROM newest JOIN current_versions v ON location_key = newest.location_name""",
)

DAILY_LOCATION_PROFILE = statement(
    READINGS,
    CURRENT_VERSIONS,
    f"""
SELECT {date_key("event_date")} AS date_key, r.location_name, location_sk, count(DISTINCT slot) AS window_count,
       count(*) AS sample_count, avg(current_speed_kmh) AS avg_speed_kmh, min(current_speed_kmh) AS min_speed_kmh,
       max(current_speed_kmh) AS max_speed_kmh, avg(ratio) AS avg_congestion_ratio,
       avg(current_travel_time::BIGINT - free_flow_travel_time) AS avg_delay_seconds
FROM readings r LEFT JOIN current_versions ON location_key = r.location_name GROUP BY ALL""",
)

CONGESTION_LEVEL_MIX = statement(
    READINGS,
    WINDOWS,
    """
SELECT city, level AS congestion_level, count(*) AS window_count,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM windows GROUP BY city, level""",
)

PEAK_PERIOD_PROFILE = statement(
    READINGS,
    WINDOWS,
    f"""
typed AS (
    SELECT *, EXISTS ({periods_covering_day("school_term", "event_date")}) AS is_school_term,
           CASE WHEN EXISTS ({periods_covering_day("holiday", "event_date")}) THEN 'Holiday'
                WHEN isodow(event_date) IN (5, 6) THEN 'Weekend'
                WHEN EXISTS ({periods_covering_day("ramadan", "event_date")}) THEN 'Ramadan' ELSE 'Weekday' END AS day_type
    FROM windows)""",
    """
SELECT city, day_type, is_school_term, time_band, count(*) AS window_count, sum(sample_count)::BIGINT AS sample_count,
       avg(speed) AS avg_speed_kmh, avg(ratio) AS avg_congestion_ratio
FROM typed GROUP BY ALL""",
)

TYPICAL_DAY_PROFILE = statement(
    READINGS,
    WINDOWS,
    """
SELECT city, isodow(event_date) IN (5, 6) AS is_weekend, ((slot % 96 + 96) % 96)::SMALLINT AS time_key,
       strftime(window_start, '%H:%M') AS period_label, time_band LIKE 'peak%' AS is_peak, count(*) AS window_count,
       avg(ratio) AS avg_congestion_ratio, count(*) FILTER (ratio < 0.5) / count(*) AS congested_share
FROM windows GROUP BY ALL""",
)

WEEKLY_LOCAL_TIME_PROFILE = statement(
    READINGS,
    WINDOWS,
    """
SELECT city, isodow(window_start + INTERVAL 2 HOUR)::INT AS day_of_week,
       hour(window_start + INTERVAL 2 HOUR)::INT AS local_hour, count(*) AS window_count,
       avg(ratio) AS avg_congestion_ratio, count(*) FILTER (ratio < 0.5) / count(*) AS congested_share
FROM windows GROUP BY ALL""",
)

CITY_CONGESTION_TIMELINE = statement(
    READINGS,
    WINDOWS,
    """
SELECT city, window_start, count(*) AS locations, count(*) FILTER (ratio < 0.5) AS congested_locations,
       count(*) FILTER (any_closed) AS closed_locations, avg(ratio) AS avg_congestion_ratio,
       first(location_name ORDER BY ratio, location_name) AS worst_location
FROM windows GROUP BY ALL""",
)

CONGESTION_ROLLUP = statement(
    CURRENT_VERSIONS,
    """
SELECT (3 - grouping(city) - grouping(area_zone) - grouping(road_type))::INT AS depth, city, area_zone, road_type,
       count(*) AS sample_count, count(DISTINCT r.location_name) AS locations, avg(current_speed_kmh) AS avg_speed_kmh,
       avg(current_travel_time::BIGINT - free_flow_travel_time) AS avg_delay_seconds
FROM flow_readings r LEFT JOIN current_versions ON location_key = r.location_name
GROUP BY ROLLUP (city, area_zone, road_type) HAVING count(*) > 0""",
)

WORST_LOCATIONS_DAILY = statement(
    READINGS,
    WINDOWS,
    """
days AS (
    SELECT city, event_date, location_name, 15 * count(*) FILTER (ratio < 0.5) AS congested_minutes,
           count(*) AS window_count, min(ratio) AS lowest_ratio
    FROM windows GROUP BY ALL)""",
    """
SELECT city, event_date, (row_number() OVER worst)::INT AS worst_rank, location_name, congested_minutes, window_count,
       lowest_ratio
FROM days WHERE congested_minutes > 0
WINDOW worst AS (PARTITION BY city, event_date ORDER BY congested_minutes DESC, lowest_ratio, location_name)
QUALIFY worst_rank <= 5""",
)

WEEK_OVER_WEEK_CHANGE = statement(
    READINGS,
    WINDOWS,
    """
SELECT a.location_name, a.event_date, count(*) AS matched_windows, avg(a.ratio) AS ratio_now,
       avg(b.ratio) AS ratio_before, avg(a.ratio) / nullif(avg(b.ratio), 0) AS ratio_index,
       count(*) FILTER (a.ratio < 0.5 AND b.ratio >= 0.5) AS newly_congested,
       count(*) FILTER (a.ratio >= 0.5 AND b.ratio < 0.5) AS newly_clear
FROM windows a JOIN windows b ON a.location_name = b.location_name AND b.slot = a.slot - 672 GROUP BY ALL""",
)

CONGESTION_EPISODES = statement(
    READINGS,
    WINDOWS,
    """
congested AS (
    SELECT *, slot - 1 IS DISTINCT FROM lag(slot) OVER (PARTITION BY location_name ORDER BY slot) AS begins
    FROM windows WHERE ratio < 0.5),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY location_name ORDER BY slot) AS episode FROM congested)""",
    f"""
SELECT location_name, min(window_start) AS episode_start, {slot_to_timestamp("max(slot) + 1")} AS episode_end,
       15 * count(*) AS duration_minutes, sum(sample_count)::BIGINT AS sample_count, min(ratio) AS lowest_ratio,
       first(window_start ORDER BY ratio, slot) AS worst_window_start
FROM numbered GROUP BY location_name, episode""",
)

ROAD_CLOSURE_SPELLS = statement(
    """
polls AS (SELECT location_name, ingested_at, bool_or(road_closed) AS closed FROM flow_readings GROUP BY ALL),
ahead AS (
    SELECT *, min(ingested_at) FILTER (NOT closed)
           OVER (PARTITION BY location_name ORDER BY ingested_at DESC) AS reopened_at
    FROM polls)""",
    """
SELECT location_name, min(ingested_at) AS closed_at, max(ingested_at) AS last_closed_at, reopened_at,
       count(*) AS closed_polls, (reopened_at - min(ingested_at)) / 60000 AS closed_minutes
FROM ahead WHERE closed GROUP BY location_name, reopened_at""",
)

FLOW_GAP_FILL = statement(
    READINGS,
    """
observed AS (
    SELECT location_name, slot, avg(current_speed_kmh) AS speed, count(*) AS n,
           lead(slot) OVER in_time AS next_slot, lead(avg(current_speed_kmh)) OVER in_time AS next_speed
    FROM readings WHERE free_flow_speed_kmh > 0 GROUP BY location_name, slot
    WINDOW in_time AS (PARTITION BY location_name ORDER BY slot))""",
    f"""
SELECT location_name, {slot_to_timestamp("slot")} AS window_start, speed AS speed_kmh, n AS sample_count, false AS is_filled
FROM observed
UNION ALL
SELECT location_name, {slot_to_timestamp("gap")}, speed + (next_speed - speed) * (gap - slot) / (next_slot - slot), 0, true
FROM (SELECT *, unnest(range(slot + 1, next_slot)) AS gap FROM observed WHERE next_slot - slot <= 5)""",
)

FROZEN_FEED_RUNS = statement(
    """
polls AS (
    SELECT location_name, ingested_at, min(struct_pack(current_speed_kmh, current_travel_time, confidence)) AS reported
    FROM flow_readings WHERE NOT road_closed GROUP BY ALL),
compared AS (
    SELECT *, reported = lag(reported) OVER in_time
           AND ingested_at - lag(ingested_at) OVER in_time <= 1800000 AS repeats
    FROM polls WINDOW in_time AS (PARTITION BY location_name ORDER BY ingested_at)),
numbered AS (
    SELECT *, count(*) FILTER (repeats IS NOT true) OVER (PARTITION BY location_name ORDER BY ingested_at) AS run
    FROM compared)""",
    """
SELECT location_name, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at, count(*) AS polls,
       reported.current_speed_kmh, reported.current_travel_time, reported.confidence
FROM numbered GROUP BY location_name, run, reported HAVING count(*) >= 6""",
)

TRAVEL_TIME_RELIABILITY = statement(
    READINGS,
    """
SELECT location_name, time_band, count(*) AS sample_count, avg(current_travel_time) AS mean_seconds,
       quantile_cont(current_travel_time, 0.5) AS median_seconds,
       quantile_cont(current_travel_time, 0.95) AS p95_seconds,
       mean_seconds / avg(free_flow_travel_time) AS travel_time_index,
       p95_seconds / avg(free_flow_travel_time) AS planning_time_index
FROM readings WHERE NOT road_closed AND current_travel_time > 0 AND free_flow_travel_time > 0 GROUP BY 1, 2""",
)

SPEED_ANOMALIES = statement(
    READINGS,
    """
usable AS (
    SELECT *, (location_name, hour, isodow(event_date) IN (5, 6)) AS peers
    FROM readings WHERE free_flow_speed_kmh > 0 AND NOT road_closed),
centred AS (SELECT *, median(current_speed_kmh) OVER (PARTITION BY peers) AS median_kmh FROM usable)""",
    """
SELECT location_name, ingested_at, current_speed_kmh, count(*) OVER (PARTITION BY peers) AS peer_count, median_kmh,
       median(abs(current_speed_kmh - median_kmh)) OVER (PARTITION BY peers) AS mad_kmh,
       (current_speed_kmh - median_kmh) / greatest(mad_kmh, 1) AS score
FROM centred QUALIFY peer_count >= 8 AND abs(score) > 5""",
)

APPROX_SPEED_PERCENTILES = statement(
    """
speeds AS (
    SELECT coalesce(city, 'unknown') AS city, frc, count(*) AS sample_count,
           list_sort(list(current_speed_kmh)) AS sorted
    FROM flow_readings LEFT JOIN monitored_points USING (location_name)
    WHERE free_flow_speed_kmh > 0 AND NOT road_closed GROUP BY ALL)""",
    f"""
SELECT city, frc, sample_count,
       {", ".join(f"sorted[ceil(0.{p}::DOUBLE * sample_count)::BIGINT] AS p{p}_kmh" for p in (15, 50, 85))}
FROM speeds""",
)
