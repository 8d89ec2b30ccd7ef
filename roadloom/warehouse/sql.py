"""The warehouse queries as DuckDB SQL."""

from roadloom.lake.sql import ENRICHED, IS_FINALIZED, SILVER_INCIDENTS, silver_flow
from roadloom.sql import (
    CURRENT_VERSIONS,
    IN_CALENDAR,
    IN_SMALLINT,
    NEAREST,
    READINGS,
    SIGHTINGS,
    WINDOWS,
    date_key,
    statement,
)

_LOCATION_ATTRIBUTES = (
    "location_name, city, governorate, area_zone, road_type, frc, lat, lon"
)


def periods_covering_day(period_kind: str, date_col: str) -> str:
    """Build a subquery for the `calendar_periods` rows of the given kind whose date range contains `date_col`."""
    return f"FROM calendar_periods WHERE period_kind = '{period_kind}' AND {date_col} BETWEEN first_date AND last_date"


def _time_key(timestamp_col: str) -> str:
    return f"(hour({timestamp_col}) * 4 + minute({timestamp_col}) // 15)::SMALLINT"


def flow_facts(condition: str, in_calendar: str = IN_CALENDAR) -> str:
    """Build the `flow_facts` CTE from the `silver_flow` windows that match `condition` and pass validation."""
    return f"""
flow_facts AS (
    SELECT {date_key("window_start")} AS date_key, {_time_key("window_start")} AS time_key, location_sk,
           window_start AS window_start_utc, window_end AS window_end_utc,
           w.* EXCLUDE (location_name, window_start, window_end, city, lat, lon)
               REPLACE (min_speed_kmh::SMALLINT AS min_speed_kmh, max_speed_kmh::SMALLINT AS max_speed_kmh,
                        sample_count::SMALLINT AS sample_count), w.location_name AS source_name
    FROM silver_flow w LEFT JOIN current_versions ON location_key = w.location_name
    WHERE {condition} AND window_start::DATE {in_calendar} AND length(frc_code) <= 5
          AND w.min_speed_kmh {IN_SMALLINT} AND w.max_speed_kmh {IN_SMALLINT} AND w.sample_count {IN_SMALLINT})"""


def incident_facts(
    location_join: str = "current_versions ON location_key = bbox_name",
    in_calendar: str = IN_CALENDAR,
) -> str:
    """Build the `incident_facts` CTE from valid `silver_incidents`, looking up `location_sk` via `location_join`."""
    return f"""
incident_facts AS (
    SELECT {date_key("event_time")} AS date_key, {_time_key("event_time")} AS time_key, location_sk, category_sk,
           event_time AS window_start_utc, start_time_parsed AS incident_start_utc, end_time_parsed AS incident_end_utc,
           incident_duration_minutes, from_location, to_location, road_numbers, s.lat, s.lon, has_known_location,
           magnitude::SMALLINT AS magnitude, magnitude_label, delay_seconds, delay_minutes, length_meters, length_km,
           is_road_closure, is_active AS is_active_at_ingestion, bbox_name AS source_name, category AS source_category
    FROM silver_incidents s LEFT JOIN {location_join} LEFT JOIN incident_categories ON category_raw = category
    WHERE event_time::DATE {in_calendar} AND coalesce(length(road_numbers), 0) <= 100 AND s.magnitude {IN_SMALLINT})"""


# CTE chains that derive `flow_facts` from `readings` and `incident_facts` from `sightings`.
FLOW_CTES = (ENRICHED, silver_flow(), CURRENT_VERSIONS, flow_facts(IS_FINALIZED))
INCIDENT_CTES = (SILVER_INCIDENTS, CURRENT_VERSIONS, incident_facts())

_LOADED_INCIDENTS = (
    "SELECT * EXCLUDE (source_name, source_category) FROM incident_facts"
)

GOLD_FLOW_LOAD = statement(
    READINGS, *FLOW_CTES, "SELECT * EXCLUDE (source_name) FROM flow_facts"
)

GOLD_INCIDENT_LOAD = statement(SIGHTINGS, *INCIDENT_CTES, _LOADED_INCIDENTS)

GOLD_FLOW_RESTATE = GOLD_FLOW_LOAD

GOLD_INCIDENT_RELINK = statement(
    SIGHTINGS,
    SILVER_INCIDENTS,
    CURRENT_VERSIONS,
    NEAREST,
    incident_facts("nearest USING (lat, lon)"),
    _LOADED_INCIDENTS,
)

_DAYS = f"""
days AS (
    SELECT range::DATE AS full_date, {date_key("range")} AS date_key,
           dayname(range) IN ('Friday', 'Saturday') AS is_weekend,
           EXISTS ({periods_covering_day("holiday", "range")}) AS is_public_holiday,
           (SELECT min(period_name) {periods_covering_day("holiday", "range")}) AS holiday_name,
           EXISTS ({periods_covering_day("ramadan", "range")}) AS is_ramadan,
           EXISTS ({periods_covering_day("school_term", "range")}) AS is_school_term
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY))"""

DIM_DATE_BUILD = statement(
    _DAYS,
    """
SELECT date_key, full_date, year(full_date)::SMALLINT AS year, quarter(full_date)::SMALLINT AS quarter,
       month(full_date)::SMALLINT AS month, monthname(full_date) AS month_name_en,
       split_part('يناير فبراير مارس أبريل مايو يونيو يوليو أغسطس سبتمبر أكتوبر نوفمبر ديسمبر', ' ', month)
           AS month_name_ar,
       week(full_date)::SMALLINT AS week_of_year, day(full_date)::SMALLINT AS day_of_month,
       isodow(full_date)::SMALLINT AS day_of_week, dayname(full_date) AS day_name_en,
       split_part('الاثنين الثلاثاء الأربعاء الخميس الجمعة السبت الأحد', ' ', day_of_week) AS day_name_ar,
       is_weekend, is_public_holiday, holiday_name, false AS is_ramadan, false AS is_school_term,
       ['Winter', 'Spring', 'Summer', 'Autumn'][month % 12 // 3 + 1] AS season,
       CASE WHEN is_public_holiday THEN 'Holiday' WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type
FROM days""",
)

CALENDAR_OVERLAY = statement(
    _DAYS,
    """
SELECT date_key, full_date, is_weekend, is_public_holiday, is_ramadan, is_school_term,
       CASE WHEN is_public_holiday THEN 'Holiday' WHEN is_weekend THEN 'Weekend'
            WHEN is_ramadan THEN 'Ramadan' ELSE 'Weekday' END AS day_type
FROM days""",
)

_SEEDED = """
seeded AS (
    SELECT *, false AS is_new FROM location_versions
    UNION ALL BY NAME
    SELECT (SELECT coalesce(max(location_sk), 0) FROM location_versions) + row_number() OVER (ORDER BY location_name)
               AS location_sk,
           location_name AS location_key, 1::SMALLINT AS version_number, location_name,
           coalesce(city, 'unknown') AS city, lat, lon, DATE '2024-01-01' AS valid_from, true AS is_current,
           true AS is_new
    FROM monitored_points
    WHERE location_name NOT IN (SELECT location_key FROM location_versions WHERE version_number = 1)
          AND length(location_name) <= 100 AND coalesce(length(city), 0) <= 50)"""

DIM_LOCATION_SEED = statement(_SEEDED, "SELECT * FROM seeded")

WAREHOUSE_BOOTSTRAP = statement(
    _DAYS,
    _SEEDED,
    """
counts(table_name, row_count, natural_keys, flagged_rows) AS (
    SELECT 'dim_date', count(*), count(DISTINCT date_key), count(*) FILTER (is_public_holiday) FROM days
    UNION ALL SELECT 'dim_location', count(*), count(DISTINCT location_key), count(*) FILTER (is_current) FROM seeded
    UNION ALL SELECT 'dim_incident_category', count(*), count(DISTINCT category_raw),
                     count(*) FILTER (causes_road_closure) FROM incident_categories
    UNION ALL VALUES ('dim_time', 96, 96, 28), ('fact_traffic_flow', 0, 0, 0), ('fact_incidents', 0, 0, 0))""",
    "SELECT *, 0::BIGINT AS added_by_rerun FROM counts",
)

DIM_CATEGORY_EXTEND = statement(
    """
added AS (
    SELECT (SELECT coalesce(max(category_sk), 0) FROM incident_categories) + row_number() OVER (ORDER BY category)
               AS category_sk, category,
           nullif(trim(left(regexp_replace(lower(category), '[^a-z0-9]+', '_', 'g'), 17), '_'), '') AS stem
    FROM (SELECT DISTINCT category FROM incident_sightings)
    WHERE category NOT IN (SELECT category_raw FROM incident_categories) AND length(category) <= 100),
extended AS (
    SELECT * EXCLUDE (icon_category_id, category_label_ar), false AS is_new FROM incident_categories
    UNION ALL
    SELECT category_sk,
           concat_ws('_', stem, CASE WHEN concat_ws('_', stem, category_sk)
                                     IN (SELECT category_key FROM incident_categories)
                                     THEN md5(category) ELSE category_sk::VARCHAR END),
           category, category, 'Other', 'low', 1::SMALLINT, false, true FROM added)""",
    "SELECT *, (SELECT count(*) FROM incident_sightings WHERE category = category_raw) AS sightings FROM extended",
)

LOCATION_SCD2_APPLY = statement(
    f"""
heads AS (
    SELECT * FROM location_versions
    QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY version_number DESC, location_sk DESC) = 1),
states AS (
    SELECT location_key, valid_from, {_LOCATION_ATTRIBUTES}, true AS is_stored FROM heads
    UNION ALL
    SELECT location_key, effective_date, {_LOCATION_ATTRIBUTES}, false FROM location_changes c
    WHERE NOT EXISTS (FROM heads h WHERE h.location_key = c.location_key AND effective_date <= h.valid_from)
    QUALIFY row_number() OVER (PARTITION BY location_key, effective_date ORDER BY change_id DESC) = 1),
effective AS (
    SELECT * FROM states
    QUALIFY NOT is_stored AND struct_pack({_LOCATION_ATTRIBUTES}) IS DISTINCT FROM
            lag(struct_pack({_LOCATION_ATTRIBUTES})) OVER (PARTITION BY location_key ORDER BY valid_from))""",
    f"""
SELECT v.* REPLACE (CASE WHEN is_current THEN coalesce(changed_on, valid_to) ELSE valid_to END AS valid_to,
                    is_current AND changed_on IS NULL AS is_current)
FROM location_versions v
     LEFT JOIN (SELECT location_key, min(valid_from) AS changed_on FROM effective GROUP BY ALL) USING (location_key)
UNION ALL
SELECT (SELECT coalesce(max(location_sk), 0) FROM location_versions)
       + row_number() OVER (ORDER BY location_key, valid_from),
       location_key, (coalesce(last_version, 0) + row_number() OVER by_date)::SMALLINT, {_LOCATION_ATTRIBUTES},
       valid_from, lead(valid_from) OVER by_date, lead(valid_from) OVER by_date IS NULL
FROM effective LEFT JOIN (SELECT location_key, version_number AS last_version FROM heads) USING (location_key)
WINDOW by_date AS (PARTITION BY location_key ORDER BY valid_from)""",
)

CURRENT_LOCATION_GEOMETRY = """
SELECT location_sk, location_key, location_name, city, lat, lon,
       CASE WHEN isfinite(lat) AND isfinite(lon) THEN printf('SRID=4326;POINT(%.7f %.7f)', lon, lat) END AS geom
FROM location_versions WHERE is_current"""

FLOW_LOCATION_AS_OF = statement(
    READINGS,
    WINDOWS,
    CURRENT_VERSIONS,
    """
SELECT w.location_name, window_start, sample_count, speed AS avg_speed_kmh, v.location_sk, v.version_number,
       v.road_type, c.location_sk AS current_location_sk
FROM windows w LEFT JOIN current_versions c ON c.location_key = w.location_name
     LEFT JOIN location_versions v ON v.location_key = w.location_name AND v.valid_from <= event_date
                                      AND coalesce(v.valid_to > event_date, true)
QUALIFY row_number() OVER (
    PARTITION BY w.location_name, slot ORDER BY v.version_number DESC, v.location_sk DESC) = 1""",
)

ROAD_CLASS_EDITS = statement(
    READINGS,
    CURRENT_VERSIONS,
    """
daily AS (
    SELECT location_name AS location_key, event_date, frc FROM readings WHERE frc ~ 'FRC[0-6]' GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY location_name, event_date ORDER BY count(*) DESC, frc) = 1),
reported AS (
    SELECT location_key, frc AS reported_frc, min(event_date) AS since, count(*) AS days FROM daily d
    WHERE event_date > (SELECT valid_from FROM current_versions WHERE location_key = d.location_key) AND
          NOT EXISTS (FROM daily WHERE location_key = d.location_key AND event_date > d.event_date AND frc <> d.frc)
    GROUP BY ALL)""",
    """
SELECT (SELECT coalesce(max(change_id), 0) FROM location_changes) + row_number() OVER (ORDER BY location_key)
           AS change_id,
       location_key, since AS effective_date, location_name, city, governorate, area_zone, road_type,
       reported_frc AS frc, lat, lon
FROM current_versions JOIN reported USING (location_key) WHERE days >= 2 AND frc IS DISTINCT FROM reported_frc""",
)

_IN_EXTENDED_CALENDAR = "BETWEEN DATE '2023-01-01' AND DATE '2027-12-31'"

GOLD_QUARANTINE_RECOVERY = statement(
    READINGS,
    SIGHTINGS,
    ENRICHED,
    silver_flow(),
    SILVER_INCIDENTS,
    CURRENT_VERSIONS,
    flow_facts(IS_FINALIZED, _IN_EXTENDED_CALENDAR),
    incident_facts(in_calendar=_IN_EXTENDED_CALENDAR),
    f"""
entries(fact_table, event_date, offered, stored, amount) AS (
    SELECT 'fact_traffic_flow', window_start::DATE, 1, 0, 0 FROM silver_flow WHERE {IS_FINALIZED}
    UNION ALL SELECT 'fact_incidents', event_time::DATE, 1, 0, 0 FROM silver_incidents
    UNION ALL SELECT 'fact_traffic_flow', window_start_utc::DATE, 0, 1, sample_count FROM flow_facts
    UNION ALL SELECT 'fact_incidents', window_start_utc::DATE, 0, 1, delay_seconds FROM incident_facts)""",
    f"""
SELECT fact_table, event_date,
       CASE WHEN event_date NOT {_IN_EXTENDED_CALENDAR} THEN NULL
            WHEN EXISTS ({periods_covering_day("holiday", "event_date")}) THEN 'Holiday'
            WHEN dayname(event_date) IN ('Friday', 'Saturday') THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       sum(stored)::BIGINT AS row_count, if(event_date {IN_CALENDAR}, 0, sum(stored))::BIGINT AS recovered_rows,
       sum(offered - stored)::BIGINT AS quarantined_rows, sum(amount)::BIGINT AS control_total
FROM entries GROUP BY fact_table, event_date""",
)

WAREHOUSE_MAINTENANCE_JOB = statement(
    READINGS,
    SIGHTINGS,
    *FLOW_CTES,
    *INCIDENT_CTES,
    f"edited AS MATERIALIZED (FROM ({LOCATION_SCD2_APPLY}))",
    _SEEDED.replace("location_versions", "edited"),
    f"categories AS MATERIALIZED (FROM ({DIM_CATEGORY_EXTEND}))",
    CURRENT_VERSIONS.replace("current_versions", "now_current").replace(
        "location_versions", "seeded"
    ),
    """
facts(fact_table, date_key, location_sk, category_sk, source_name, source_category, amount) AS (
    SELECT 'fact_incidents', date_key, location_sk, category_sk, source_name, source_category, delay_seconds
    FROM incident_facts
    UNION ALL SELECT 'fact_traffic_flow', date_key, location_sk, NULL, source_name, NULL, sample_count
    FROM flow_facts)""",
    """
SELECT fact_table, date_key, v.location_key, v.version_number, category_raw, count(*) AS row_count,
       count(*) FILTER (f.location_sk IS NULL AND n.location_sk IS NOT NULL
                        OR f.category_sk IS NULL AND category_raw IS NOT NULL) AS repaired_rows,
       sum(amount)::BIGINT AS control_total
FROM facts f LEFT JOIN now_current n ON n.location_key = source_name
     LEFT JOIN seeded v ON v.location_sk = coalesce(f.location_sk, n.location_sk)
     LEFT JOIN (SELECT DISTINCT category_raw FROM categories) ON category_raw = source_category
GROUP BY ALL""",
)
