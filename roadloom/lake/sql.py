"""DuckDB SQL equivalents of the Silver queries."""

from roadloom.sql import (
    FINAL_WATERMARK,
    READINGS,
    SIGHTINGS,
    slot_to_timestamp,
    statement,
    millis_to_timestamp,
)

ENRICHED = f"""
enriched AS (
    SELECT r.*, {millis_to_timestamp("ingested_at")} AS event_time, coalesce(segment_lat, query_lat) AS lat,
           coalesce(segment_lon, query_lon) AS lon, coalesce(p.city, 'unknown') AS city,
           CASE frc WHEN 'FRC0' THEN 'Motorway / Freeway' WHEN 'FRC1' THEN 'Major Road'
           WHEN 'FRC2' THEN 'Secondary Road'
                WHEN 'FRC3' THEN 'Connecting Road' WHEN 'FRC4' THEN 'Minor Road' WHEN 'FRC5' THEN 'Local Road'
                WHEN 'FRC6' THEN 'Private / Unpaved Road' ELSE 'Unknown' END AS frc_label,
           CASE WHEN free_flow_speed_kmh > 0
                THEN round((free_flow_speed_kmh::DOUBLE - current_speed_kmh) * 10000 / free_flow_speed_kmh) / 100
           END AS speed_drop_pct,
           current_travel_time::BIGINT - free_flow_travel_time AS travel_time_delay_seconds,
           round(travel_time_delay_seconds / 60, 2) AS travel_time_delay_minutes,
           round((1 - ratio) * 100, 2) AS congestion_severity_score, level AS congestion_level,
           CASE WHEN confidence::DOUBLE >= 0.8 THEN 'high' WHEN confidence >= 0.5 THEN 'medium' ELSE 'low'
           END AS confidence_band
    FROM readings r LEFT JOIN monitored_points p USING (location_name))"""


def silver_flow(slots: int = 1) -> str:
    """Build the `silver_flow` CTE, which aggregates flow metrics over windows of `slots` 15-minute slots."""
    earliest_columns = {
        "frc_code": "frc",
        "frc_label": "frc_label",
        "congestion_level": "level",
    }
    earliest_columns |= {
        "confidence_band": "confidence_band",
        "road_closed_flag": "road_closed",
    }
    earliest_sql = "first({0} ORDER BY ingested_at, {0})".format
    return f"""
silver_flow AS (
    SELECT location_name, {slot_to_timestamp("slot - back")} AS window_start,
           {slot_to_timestamp(f"slot - back + {slots}")} AS window_end, city,
           avg(current_speed_kmh) AS avg_speed_kmh, avg(free_flow_speed_kmh) AS avg_free_flow_kmh,
           avg(ratio) AS avg_congestion_ratio, min(ratio) AS min_congestion_ratio, max(ratio) AS max_congestion_ratio,
           avg(current_travel_time) AS avg_travel_time_seconds,
           avg(free_flow_travel_time) AS avg_free_flow_travel_time_seconds,
           avg(travel_time_delay_seconds) AS avg_travel_time_delay_seconds,
           avg(travel_time_delay_minutes) AS avg_travel_time_delay_minutes, avg(speed_drop_pct) AS avg_speed_drop_pct,
           avg(congestion_severity_score) AS avg_congestion_severity_score, avg(confidence) AS avg_confidence,
           {", ".join(f"{earliest_sql(source)} AS {name}" for name, source in earliest_columns.items())},
           min(current_speed_kmh) AS min_speed_kmh, max(current_speed_kmh) AS max_speed_kmh,
           {earliest_sql("lat")} AS lat, {earliest_sql("lon")} AS lon, count(*) AS sample_count
    FROM (SELECT *, unnest(range({slots})) AS back FROM enriched) GROUP BY 1, 2, 3, 4)"""


SILVER_INCIDENTS = """
silver_incidents AS (
    SELECT bbox_name, category, icon_category_id, magnitude, from_location, to_location, delay_seconds, length_meters,
           road_numbers, time_validity, probability_of_occurrence, number_of_reports, last_report_time, lat, lon,
           broker_time, event_time, coalesce(city, 'unknown') AS city, start_time_parsed, end_time_parsed,
           round((floor(epoch(end_time_parsed)) - floor(epoch(start_time_parsed))) / 60, 2)
               AS incident_duration_minutes,
           round(delay_seconds / 60, 2) AS delay_minutes, length_meters / 1000 AS length_km, magnitude_label,
           is_road_closure, lat IS NOT NULL AND lon IS NOT NULL AS has_known_location, is_active
    FROM sightings LEFT JOIN monitored_boxes USING (bbox_name))"""

IS_FINALIZED = f"epoch_ms(window_end) <= {FINAL_WATERMARK}"

ENRICH_FLOW_READINGS = statement(
    READINGS,
    ENRICHED,
    """
SELECT * EXCLUDE (slot, event_date, hour, time_band, ratio, level) REPLACE (ratio AS congestion_ratio)
FROM enriched""",
)

SILVER_FLOW_WINDOWS = statement(
    READINGS, ENRICHED, silver_flow(), "SELECT * FROM silver_flow"
)

SILVER_FLOW_STREAM = statement(
    READINGS, ENRICHED, silver_flow(), f"SELECT * FROM silver_flow WHERE {IS_FINALIZED}"
)

SLIDING_FLOW_WINDOWS = statement(
    READINGS, ENRICHED, silver_flow(slots=4), "SELECT * FROM silver_flow"
)

SILVER_INCIDENT_STREAM = statement(
    SIGHTINGS, SILVER_INCIDENTS, "SELECT * FROM silver_incidents"
)

SILVER_INCIDENT_REBUILD = SILVER_INCIDENT_STREAM
