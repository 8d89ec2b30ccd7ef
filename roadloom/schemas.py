"""Explicit schemas for the feed records and input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TYPES = {
    "smallint": ShortType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
    "binary": BinaryType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


def build_schema(*base_schemas: StructType, **columns: str) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns`. A `?` type suffix means nullable."""
    base_fields = [field for schema in base_schemas for field in schema]
    new_fields = [
        StructField(name, TYPES[dtype.rstrip("?")], dtype.endswith("?"))
        for name, dtype in columns.items()
    ]
    return StructType(base_fields + new_fields)


# Feed record schemas, with fields in wire order. Nullable fields are encoded as Avro unions with null first.
FLOW_RECORD = build_schema(
    ingested_at="bigint",
    location_name="string",
    query_lat="double",
    query_lon="double",
    segment_lat="double?",
    segment_lon="double?",
    frc="string",
    current_speed_kmh="int",
    free_flow_speed_kmh="int",
    current_travel_time="int",
    free_flow_travel_time="int",
    confidence="float",
    road_closed="boolean",
    congestion_ratio="float?",
)
INCIDENT_RECORD = build_schema(
    ingested_at="bigint",
    bbox_name="string",
    category="string",
    icon_category_id="int",
    magnitude="int",
    from_location="string?",
    to_location="string?",
    delay_seconds="int",
    length_meters="int",
    road_numbers="string?",
    start_time="string?",
    end_time="string?",
    time_validity="string?",
    probability_of_occurrence="string?",
    number_of_reports="int?",
    last_report_time="string?",
    lat="double?",
    lon="double?",
)

FLOW_READING = build_schema(FLOW_RECORD, broker_time="timestamp")
INCIDENT_SIGHTING = build_schema(INCIDENT_RECORD, broker_time="timestamp")

# `topic` comes last so that the schema also matches a folder partitioned by topic.
TOPIC_MESSAGE = build_schema(
    partition_no="int",
    msg_offset="bigint",
    msg_key="binary?",
    msg_value="binary?",
    broker_time="timestamp",
    broker_time_type="int",
    topic="string",
)

LOCATION_ATTRIBUTES = build_schema(
    location_name="string",
    city="string",
    governorate="string?",
    area_zone="string?",
    road_type="string?",
    frc="string?",
    lat="double?",
    lon="double?",
)

INPUT_TABLES = {
    "flow_readings": FLOW_READING,
    "incident_sightings": INCIDENT_SIGHTING,
    "topic_messages": TOPIC_MESSAGE,
    "flow_responses": build_schema(
        ingested_at="bigint",
        location_name="string",
        query_lat="double",
        query_lon="double",
        http_status="int?",
        body="string?",
    ),
    "incident_responses": build_schema(
        ingested_at="bigint", bbox_name="string", http_status="int?", body="string?"
    ),
    "monitored_points": build_schema(
        location_name="string", lat="double", lon="double", city="string?"
    ),
    "monitored_boxes": build_schema(
        bbox_name="string",
        min_lat="double",
        min_lon="double",
        max_lat="double",
        max_lon="double",
        city="string?",
    ),
    "location_versions": build_schema(
        build_schema(
            location_sk="bigint", location_key="string", version_number="smallint"
        ),
        LOCATION_ATTRIBUTES,
        valid_from="date",
        valid_to="date?",
        is_current="boolean",
    ),
    "location_changes": build_schema(
        build_schema(change_id="bigint", location_key="string", effective_date="date"),
        LOCATION_ATTRIBUTES,
    ),
    "incident_categories": build_schema(
        category_sk="bigint",
        category_key="string",
        category_raw="string",
        icon_category_id="smallint?",
        category_label_en="string",
        category_label_ar="string?",
        category_group="string",
        severity_level="string",
        severity_rank="smallint",
        causes_road_closure="boolean",
    ),
    "calendar_periods": build_schema(
        period_kind="string", period_name="string?", first_date="date", last_date="date"
    ),
}
