"""Flatten stored API responses into feed records.

Both parsers return every candidate record with its `msg_key`. Rejected records have a `reason` and the
offending JSON in `evidence`. Use `records` and `select_rejects` to separate accepted and rejected rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadloom.feeds.messages import FLOW, INCIDENTS, Feed
from roadloom.functions.common import evaluate_once, first_match
from roadloom.functions.documents import (
    as_variant_map,
    as_variant_array,
    has_type_mismatch,
    members,
    middle_element,
    typed,
    with_json_object,
)
from roadloom.functions.flow import speed_ratio
from roadloom.functions.incidents import category_from_icon, join_road_numbers
from roadloom.operators.joins import ensure_parallelism

MIN_HTTP_ERROR_STATUS = 400

# Record field -> (API field, default used when the API field is missing or null).
FLOW_FIELD_MAPPING = {
    "frc": ("frc", ""),
    "current_speed_kmh": ("currentSpeed", 0),
    "free_flow_speed_kmh": ("freeFlowSpeed", 0),
    "current_travel_time": ("currentTravelTime", 0),
    "free_flow_travel_time": ("freeFlowTravelTime", 0),
    "confidence": ("confidence", 0),
    "road_closed": ("roadClosure", False),
}
INCIDENT_FIELD_MAPPING = {
    "icon_category_id": ("iconCategory", 0),
    "magnitude": ("magnitudeOfDelay", 0),
    "from_location": ("from", None),
    "to_location": ("to", None),
    "delay_seconds": ("delay", 0),
    "length_meters": ("length", 0),
    "road_numbers": ("roadNumbers", None),
    "start_time": ("startTime", None),
    "end_time": ("endTime", None),
    "time_validity": ("timeValidity", None),
    "probability_of_occurrence": ("probabilityOfOccurrence", None),
    "number_of_reports": ("numberOfReports", None),
    "last_report_time": ("lastReportTime", None),
}


def parse_flow_responses(responses: DataFrame) -> DataFrame:
    """Parse one flow record from each successful response whose body is not an empty JSON object."""
    segment = F.col("segment")
    vertex = F.col("vertex")
    raw_fields = {
        field: segment[api_field]
        for field, (api_field, _) in FLOW_FIELD_MAPPING.items()
    }
    raw_fields |= {
        "segment_lat": vertex["latitude"],
        "segment_lon": vertex["longitude"],
    }
    containers = {
        "segment": _flow_payload(),
        "line": segment["coordinates"],
        "vertices": F.col("line")["coordinate"],
        "vertex": middle_element(F.col("vertices")),
    }
    flattened = (
        _parse_successful_responses(responses)
        .filter(~_is_empty_object())
        .withColumn(
            "segment",
            members(
                containers["segment"],
                [*_api_field_names(FLOW_FIELD_MAPPING), "coordinates"],
            ),
        )
        .withColumn("line", members(containers["line"], ["coordinate"]))
        .withColumn("vertices", as_variant_array(containers["vertices"]))
        .withColumn("vertex", members(containers["vertex"], ["latitude", "longitude"]))
        .withColumns(_cast_fields(FLOW, raw_fields))
    )
    return (
        _with_reject_reason(
            flattened, FLOW, containers | raw_fields, offender=F.col("body")
        )
        .withColumns(_fill_defaults(FLOW, FLOW_FIELD_MAPPING))
        .withColumn(
            "congestion_ratio",
            speed_ratio(F.col("current_speed_kmh"), F.col("free_flow_speed_kmh")),
        )
        .select(
            *FLOW.record.names,
            F.col("location_name").alias("msg_key"),
            "reason",
            "evidence"
        )
    )


def parse_incident_responses(responses: DataFrame) -> DataFrame:
    """Explode each successful response into one record per incident object, with its array index in `element_no`."""
    properties = F.col("properties")
    raw_fields = {
        field: properties[api_field]
        for field, (api_field, _) in INCIDENT_FIELD_MAPPING.items()
    }
    roads = as_variant_array(raw_fields["road_numbers"])
    has_non_string_road = F.exists(
        roads, lambda road: has_type_mismatch([(road, typed(road, "string"))])
    )
    typed_fields = _cast_fields(INCIDENTS, raw_fields) | {
        "length_meters": typed(raw_fields["length_meters"], "double").try_cast("int"),
        "road_numbers": F.when(~has_non_string_road, roads.cast("array<string>")),
    }
    flattened = (
        _parse_successful_responses(responses)
        # Only malformed bodies are needed downstream; null the rest to avoid copying them to every exploded row.
        .withColumn("body", F.when(F.col("is_malformed"), F.col("body")))
        .select(
            "*", F.posexplode_outer(_incident_payload()).alias("element_no", "element")
        )
        .withColumn(
            "incident",
            evaluate_once(members(F.col("element"), ["geometry", "properties"])),
        )
        .filter(F.col("is_malformed") | F.col("incident").isNotNull())
        .withColumn(
            "properties",
            members(
                F.col("incident.properties"), _api_field_names(INCIDENT_FIELD_MAPPING)
            ),
        )
        .withColumn(
            "geometry", members(F.col("incident.geometry"), ["type", "coordinates"])
        )
        .withColumn("position", _geojson_position(F.col("geometry")))
        .withColumns(typed_fields)
    )
    has_lon_lat = F.size("position") >= 2
    derived_fields = {
        "category": category_from_icon(F.col("icon_category_id")),
        "road_numbers": join_road_numbers(F.col("road_numbers")),
        "lon": F.when(has_lon_lat, typed(F.get("position", 0), "double")),
        "lat": F.when(has_lon_lat, typed(F.get("position", 1), "double")),
        "msg_key": F.concat_ws("_", "bbox_name", "element_no"),
    }
    fields_to_validate = {"properties": F.col("incident.properties"), **raw_fields}
    return (
        _with_reject_reason(
            flattened,
            INCIDENTS,
            fields_to_validate,
            offender=F.coalesce("body", F.to_json("element")),
        )
        .withColumns(_fill_defaults(INCIDENTS, INCIDENT_FIELD_MAPPING) | derived_fields)
        .select(*INCIDENTS.record.names, "element_no", "msg_key", "reason", "evidence")
    )


def parse_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Parse responses with the feed's parser."""
    return (
        parse_flow_responses if feed.name == FLOW.name else parse_incident_responses
    )(responses)


def records(parsed: DataFrame) -> DataFrame:
    """Return the accepted rows from a parser's output."""
    return parsed.filter(F.col("reason").isNull()).drop("reason", "evidence")


def select_rejects(parsed: DataFrame) -> DataFrame:
    """Return `msg_key`, `reason` and `evidence` for the rejected rows in a parser's output."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "msg_key", "reason", "evidence"
    )


def with_poll_outcome(responses: DataFrame, feed: Feed) -> DataFrame:
    """Add an `outcome` column that classifies each poll, without validating the response's field values."""
    if feed.name == FLOW.name:
        has_data = as_variant_map(_flow_payload()).isNotNull()
    else:
        has_data = F.size(_incident_payload()) > 0
    outcome_conditions = {
        "no_answer": F.col("http_status").isNull(),
        "http_error": F.col("http_status") >= MIN_HTTP_ERROR_STATUS,
        "empty": F.col("body").isNull() | _is_empty_object(),
        "malformed": F.col("document").isNull(),
        "ok": has_data,
    }
    parsed = with_json_object(ensure_parallelism(responses), "document", F.col("body"))
    return parsed.withColumn(
        "outcome", first_match(outcome_conditions, "no_data")
    ).drop("document")


def _parse_successful_responses(responses: DataFrame) -> DataFrame:
    successful = ensure_parallelism(responses).filter(
        (F.col("http_status") < MIN_HTTP_ERROR_STATUS) & F.col("body").isNotNull()
    )
    return with_json_object(successful, "document", F.col("body")).withColumn(
        "is_malformed", F.isnull("document")
    )


def _is_empty_object() -> Column:
    return F.size("document").eqNullSafe(0)


def _flow_payload() -> Column:
    return F.col("document")["flowSegmentData"]


def _incident_payload() -> Column:
    return as_variant_array(F.col("document")["incidents"])


def _geojson_position(geometry: Column) -> Column:
    """Return the [lon, lat] of a Point, or of a LineString's middle vertex."""
    geometry_type = typed(geometry["type"], "string")
    coordinates = as_variant_array(geometry["coordinates"])
    return F.when(
        geometry_type == "LineString", as_variant_array(middle_element(coordinates))
    ).when(geometry_type == "Point", coordinates)


def _api_field_names(mapping: dict) -> list[str]:
    return [api_field for api_field, _ in mapping.values()]


def _cast_fields(feed: Feed, raw_fields: dict[str, Column]) -> dict[str, Column]:
    return {
        field: typed(value, feed.record[field].dataType.simpleString())
        for field, value in raw_fields.items()
    }


def _fill_defaults(feed: Feed, mapping: dict) -> dict[str, Column]:
    return {
        field: F.coalesce(field, F.lit(default).cast(feed.record[field].dataType))
        for field, (_, default) in mapping.items()
        if default is not None
    }


def _with_reject_reason(
    df: DataFrame, feed: Feed, raw_fields: dict[str, Column], offender: Column
) -> DataFrame:
    """Validate rows and add `reason` and `evidence`. `raw_fields` maps each column to its source JSON value."""
    error_conditions = {
        "malformed_body": F.col("is_malformed"),
        "bad_value": has_type_mismatch(
            (value, F.col(name)) for name, value in raw_fields.items()
        ),
    }
    evidence = F.to_json(F.struct("ingested_at", feed.source, offender.alias("body")))
    validated = df.withColumn("reason", evaluate_once(first_match(error_conditions)))
    return validated.withColumn(
        "evidence", F.when(F.col("reason").isNotNull(), evidence)
    )
