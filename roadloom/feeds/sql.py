"""DuckDB SQL equivalents of the feed queries, excluding those that read or write Avro."""

from roadloom.sql import statement, time_band


def _parsed_json_cte(table: str) -> str:
    return f"""
{table}_parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM {table})"""


def _has_json_type(value: str, *json_types: str) -> str:
    return f"coalesce(json_type({value}) IN {('NULL', *json_types)}, true)"


def _are_integers(parent: str, *field_names: str) -> str:
    values = [f"({parent} -> '{name}')" for name in field_names]
    range_check = (
        "coalesce(try_cast({0} AS DOUBLE) BETWEEN -2147483648 AND 2147483647, true)"
    )
    return " AND ".join(
        f"{_has_json_type(value, 'BIGINT', 'UBIGINT')} AND {range_check.format(value)}"
        for value in values
    )


_NUMERIC_TYPES = ("BIGINT", "UBIGINT", "DOUBLE")
_INCIDENT_STRING_FIELDS = (
    "from",
    "to",
    "startTime",
    "endTime",
    "timeValidity",
    "probabilityOfOccurrence",
    "lastReportTime",
)

FLOW_RECORDS = f"""{_parsed_json_cte("flow_responses")},
flow_answers AS (
    SELECT *, doc -> 'flowSegmentData' AS segment, json_extract(segment, '$.coordinates.coordinate[*]') AS line,
           line[len(line) // 2 + 1] AS vertex,
           {_has_json_type("segment", "OBJECT")} AND {_has_json_type("segment -> 'frc'", "VARCHAR")}
           AND {_has_json_type("segment -> 'confidence'", *_NUMERIC_TYPES)} AND {_has_json_type("segment -> 'roadClosure'", "BOOLEAN")}
           AND {_are_integers("segment", "currentSpeed", "freeFlowSpeed", "currentTravelTime", "freeFlowTravelTime")}
               AS is_valid
    FROM flow_responses_parsed WHERE http_status < 400 AND body IS NOT NULL),
flow_records AS (
    SELECT ingested_at, location_name, query_lat, query_lon,
           (vertex ->> 'latitude')::DOUBLE AS segment_lat, (vertex ->> 'longitude')::DOUBLE AS segment_lon,
           coalesce(segment ->> 'frc', '') AS frc,
           coalesce((segment ->> 'currentSpeed')::INT, 0) AS current_speed_kmh,
           coalesce((segment ->> 'freeFlowSpeed')::INT, 0) AS free_flow_speed_kmh,
           coalesce((segment ->> 'currentTravelTime')::INT, 0) AS current_travel_time,
           coalesce((segment ->> 'freeFlowTravelTime')::INT, 0) AS free_flow_travel_time,
           coalesce((segment ->> 'confidence')::DOUBLE, 0)::FLOAT AS confidence,
           coalesce((segment ->> 'roadClosure')::BOOLEAN, false) AS road_closed,
           (round(current_speed_kmh::DOUBLE * 1000 / nullif(free_flow_speed_kmh, 0)) / 1000)::FLOAT AS congestion_ratio
    FROM flow_answers WHERE is_valid AND len(json_keys(doc)) > 0)"""

INCIDENT_RECORDS = f"""{_parsed_json_cte("incident_responses")},
incident_elements AS (
    SELECT ingested_at, bbox_name, unnest(listed) AS element, generate_subscripts(listed, 1)::INT - 1 AS element_no
    FROM (SELECT *, json_extract(doc, '$.incidents[*]') AS listed
          FROM incident_responses_parsed WHERE http_status < 400)),
incident_answers AS (
    SELECT *, element -> 'properties' AS p, json_extract(element, '$.geometry.coordinates[*]') AS line,
           CASE element ->> '$.geometry.type' WHEN 'Point' THEN line
                WHEN 'LineString' THEN json_extract(line[len(line) // 2 + 1], '$[*]') END AS position,
           {_has_json_type("p", "OBJECT")} AND {_has_json_type("p -> 'length'", *_NUMERIC_TYPES)} AND {_has_json_type("p -> 'roadNumbers'", "ARRAY")}
           AND {" AND ".join(_has_json_type(f"p -> '{name}'", "VARCHAR") for name in _INCIDENT_STRING_FIELDS)}
           AND {_are_integers("p", "iconCategory", "magnitudeOfDelay", "delay", "numberOfReports")} AS is_valid
    FROM incident_elements WHERE json_type(element) = 'OBJECT'),
incident_records AS (
    SELECT ingested_at, bbox_name,
           CASE (p ->> 'iconCategory')::INT WHEN 1 THEN 'Accident' WHEN 2 THEN 'Fog' WHEN 3 THEN 'Dangerous conditions'
                WHEN 4 THEN 'Rain' WHEN 5 THEN 'Ice' WHEN 6 THEN 'Jam' WHEN 7 THEN 'Lane closed'
                WHEN 8 THEN 'Road closed' WHEN 9 THEN 'Road works' WHEN 10 THEN 'Wind' WHEN 11 THEN 'Flooding'
                WHEN 14 THEN 'Broken down vehicle' ELSE 'Unknown' END AS category,
           coalesce((p ->> 'iconCategory')::INT, 0) AS icon_category_id,
           coalesce((p ->> 'magnitudeOfDelay')::INT, 0) AS magnitude,
           p ->> 'from' AS from_location, p ->> 'to' AS to_location, coalesce((p ->> 'delay')::INT, 0) AS delay_seconds,
           coalesce(trunc((p ->> 'length')::DOUBLE)::INT, 0) AS length_meters,
           nullif(array_to_string(p ->> '$.roadNumbers[*]', ', '), '') AS road_numbers,
           p ->> 'startTime' AS start_time, p ->> 'endTime' AS end_time, p ->> 'timeValidity' AS time_validity,
           p ->> 'probabilityOfOccurrence' AS probability_of_occurrence,
           (p ->> 'numberOfReports')::INT AS number_of_reports, p ->> 'lastReportTime' AS last_report_time,
           position[2]::DOUBLE AS lat, CASE WHEN len(position) >= 2 THEN position[1]::DOUBLE END AS lon, element_no
    FROM incident_answers WHERE is_valid)"""

NORMALIZE_FLOW_RESPONSES = statement(FLOW_RECORDS, "SELECT * FROM flow_records")

NORMALIZE_INCIDENT_RESPONSES = statement(
    INCIDENT_RECORDS, "SELECT * FROM incident_records"
)

DEAD_LETTER_ROUTE = statement(
    FLOW_RECORDS,
    INCIDENT_RECORDS,
    """
SELECT 'flow' AS feed, location_name AS msg_key, ingested_at,
       CASE WHEN doc IS NULL THEN 'malformed_body' ELSE 'bad_value' END AS reason
FROM flow_answers WHERE doc IS NULL OR NOT is_valid
UNION ALL SELECT 'incidents', bbox_name, ingested_at, 'malformed_body'
FROM incident_responses_parsed WHERE http_status < 400 AND body IS NOT NULL AND doc IS NULL
UNION ALL SELECT 'incidents', bbox_name || '_' || element_no, ingested_at, 'bad_value'
FROM incident_answers WHERE NOT is_valid""",
)

DEAD_LETTER_SUMMARY = statement(
    """
texts AS (SELECT DISTINCT *, try(decode(msg_value)) AS body FROM topic_messages WHERE topic = 'traffic-dlq')""",
    _parsed_json_cte("texts"),
    """
letters AS (
    SELECT *, CASE WHEN json_type(doc -> 'reason') = 'VARCHAR' THEN doc ->> 'reason' END AS reason
    FROM texts_parsed)""",
    """
SELECT make_timestamp(epoch_us(broker_time))::DATE AS letter_date,
       CASE WHEN reason IS NULL THEN 'unknown' WHEN (doc ->> '$.record.location_name') IS NOT NULL THEN 'flow'
            WHEN (doc ->> '$.record.bbox_name') IS NOT NULL THEN 'incidents' ELSE 'unknown' END AS feed,
       reason, count(*) AS letters, count(DISTINCT msg_key) AS distinct_keys,
       min(broker_time) AS first_at, max(broker_time) AS last_at
FROM letters GROUP BY ALL""",
)

TOPIC_OFFSET_AUDIT = statement(
    """
offsets AS (
    SELECT topic, partition_no, msg_offset, count(*) AS copies,
           coalesce(msg_offset - lag(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) - 1, 0)
               AS gap
    FROM topic_messages GROUP BY topic, partition_no, msg_offset)""",
    """
SELECT topic, partition_no, sum(copies)::BIGINT AS row_count, count(*) AS messages,
       sum(copies - 1)::BIGINT AS redelivered, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gap_count, sum(gap)::BIGINT AS missing_offsets, max(gap) AS largest_gap
FROM offsets GROUP BY ALL""",
)

POLL_OUTCOME_REPORT = statement(
    _parsed_json_cte("flow_responses"),
    _parsed_json_cte("incident_responses"),
    """
polls AS (
    SELECT 'flow' AS feed, location_name AS source, ingested_at, http_status, body, doc,
           json_type(doc -> 'flowSegmentData') = 'OBJECT' AS has_data FROM flow_responses_parsed
    UNION ALL SELECT 'incidents', bbox_name, ingested_at, http_status, body, doc,
           json_array_length(doc -> 'incidents') > 0 FROM incident_responses_parsed),
outcomes AS (
    SELECT feed, epoch_ms(ingested_at)::DATE AS poll_date,
           CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status >= 400 THEN 'http_error'
                WHEN body IS NULL OR len(json_keys(doc)) = 0 THEN 'empty' WHEN doc IS NULL THEN 'malformed'
                WHEN has_data THEN 'ok' ELSE 'no_data' END AS outcome,
           count(*) AS responses, count(DISTINCT source) AS sources
    FROM polls GROUP BY ALL)""",
    "SELECT *, responses / sum(responses) OVER (PARTITION BY feed, poll_date) AS share FROM outcomes",
)

ARRIVAL_LAG_PROFILE = statement(
    f"""
arrivals AS (
    SELECT 'flow' AS feed, ingested_at, epoch_us(broker_time) AS arrived FROM flow_readings
    UNION ALL SELECT 'incidents', ingested_at, epoch_us(broker_time) FROM incident_sightings),
lags AS (
    SELECT feed, {time_band("hour(make_timestamp(arrived))")} AS time_band, count(*) AS records,
           list_sort(list(floor((arrived - ingested_at * 1000) / 1000000)::BIGINT)) AS sorted
    FROM arrivals GROUP BY ALL)""",
    f"""
SELECT feed, time_band, records,
       {", ".join(f"sorted[ceil(0.{p}::DOUBLE * records)::BIGINT] AS p{p}_seconds" for p in (50, 95, 99))},
       sorted[-1] AS max_seconds
FROM lags""",
)

MESSAGE_SCHEMA_CENSUS = """
SELECT topic, ('0x' || nullif(regexp_extract(hex(msg_value), '^00(.{8})', 1), ''))::BIGINT AS schema_id,
       count(*) AS row_count, avg(octet_length(msg_value)) AS avg_value_bytes,
       min(broker_time) AS first_at, max(broker_time) AS last_at
FROM topic_messages WHERE topic IN ('traffic-flow', 'traffic-incidents') GROUP BY ALL"""
