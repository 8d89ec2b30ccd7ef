"""The star schema. These declarations drive table creation, defaults, casts and every integrity check."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from roadloom.functions.flow import road_class_label
from roadloom.functions.geo import point_geometry
from roadloom.schemas import TYPES


@dataclass(frozen=True)
class Field:
    """A column and its rules.

    `default` fills the column when a load leaves it out, whereas `computed` is applied on every write.
    `parent` is the dimension that it refers to. `subject` stands for the column in rule names.
    An `is_trace` column tells where a row came from rather than what it measures.
    """

    name: str
    kind: str
    required: bool = False
    width: int | None = None
    allowed: Collection[int] | None = None
    default: object = None
    computed: Callable[[], Column] | None = None
    parent: "Table | None" = None
    subject: str | None = None
    is_trace: bool = False


@dataclass(frozen=True)
class Table:
    """A warehouse table. Its first field is the primary key."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The primary key column."""
        return self.fields[0].name

    @property
    def unique_keys(self) -> tuple[tuple[str, ...], ...]:
        """The primary key and the other unique keys."""
        return ((self.key,), *self.unique)

    @property
    def loaded_fields(self) -> list[Field]:
        """The fields that a load brings along, as opposed to the key, geometry and load time added to them."""
        return [
            field
            for field in self.fields[1:]
            if not (field.computed or field.is_trace or callable(field.default))
        ]

    @property
    def source_columns(self) -> list[str]:
        """The texts from the feed that a fact's dimension keys are looked up by."""
        return [
            field.name
            for field in self.fields
            if field.is_trace and field.kind == "string"
        ]

    @property
    def schema(self) -> StructType:
        """The stored columns."""
        return StructType(
            [
                StructField(field.name, TYPES[field.kind], not field.required)
                for field in self.fields
            ]
        )


def _boolean_field(name: str, default: bool = False) -> Field:
    return Field(name, "boolean", required=True, default=default)


def _string_field(name: str, width: int) -> Field:
    return Field(name, "string", required=True, width=width)


def _smallint_field(name: str, allowed: Collection[int] | None = None) -> Field:
    return Field(name, "smallint", required=True, allowed=allowed)


def _road_class_label_or_null() -> Column:
    return F.when(F.isnotnull("frc"), road_class_label())


_POSITION_FIELDS = (
    Field("lat", "double"),
    Field("lon", "double"),
    Field("geom", "string", computed=point_geometry),
)

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", "int", required=True),
        Field("full_date", "date", required=True),
        _smallint_field("year"),
        _smallint_field("quarter", range(1, 5)),
        _smallint_field("month", range(1, 13)),
        _string_field("month_name_en", 10),
        _string_field("month_name_ar", 20),
        _smallint_field("week_of_year", range(1, 54)),
        _smallint_field("day_of_month", range(1, 32)),
        _smallint_field("day_of_week", range(1, 8)),
        _string_field("day_name_en", 10),
        _string_field("day_name_ar", 20),
        _boolean_field("is_weekend"),
        _boolean_field("is_public_holiday"),
        Field("holiday_name", "string", width=100),
        _boolean_field("is_ramadan"),
        _boolean_field("is_school_term"),
        _string_field("season", 10),
        _string_field("day_type", 20),
    ),
    unique=(("full_date",),),
)

DIM_TIME = Table(
    "dim_time",
    (
        _smallint_field("time_key"),
        _smallint_field("hour", range(24)),
        _smallint_field("minute", range(0, 60, 15)),
        _string_field("period_label", 10),
        _boolean_field("is_peak_am"),
        _boolean_field("is_peak_pm"),
        _boolean_field("is_off_peak"),
        _boolean_field("is_overnight"),
    ),
    unique=(("hour", "minute"),),
)

DIM_LOCATION = Table(
    "dim_location",
    (
        Field("location_sk", "bigint", required=True),
        _string_field("location_key", 100),
        Field("version_number", "smallint", required=True, default=1),
        _string_field("location_name", 100),
        _string_field("city", 50),
        Field("governorate", "string", width=50),
        Field("area_zone", "string", width=100),
        Field("road_type", "string", width=50),
        Field("frc", "string", width=5),
        Field("frc_label", "string", width=50, computed=_road_class_label_or_null),
        *_POSITION_FIELDS,
        Field("valid_from", "date", required=True),
        Field("valid_to", "date"),
        _boolean_field("is_current", default=True),
    ),
    unique=(("location_key", "version_number"),),
)

DIM_CATEGORY = Table(
    "dim_incident_category",
    (
        Field("category_sk", "bigint", required=True),
        _string_field("category_key", 50),
        _string_field("category_raw", 100),
        Field("icon_category_id", "smallint"),
        _string_field("category_label_en", 100),
        Field("category_label_ar", "string", width=100),
        _string_field("category_group", 50),
        _string_field("severity_level", 20),
        _smallint_field("severity_rank"),
        _boolean_field("causes_road_closure"),
    ),
    unique=(("category_key",), ("category_raw",)),
)

_DIMENSION_KEY_FIELDS = (
    Field("date_key", "int", required=True, parent=DIM_DATE, subject="date"),
    Field("time_key", "smallint", required=True, parent=DIM_TIME, subject="time"),
    Field("location_sk", "bigint", parent=DIM_LOCATION),
)
_INSERTED_AT_FIELD = Field(
    "inserted_at", "timestamp", required=True, default=F.current_timestamp
)
_LINEAGE_FIELDS = (
    Field("repaired_at", "timestamp", is_trace=True),
    Field("source_name", "string", is_trace=True),
)

FACT_FLOW = Table(
    "fact_traffic_flow",
    (
        Field("flow_sk", "bigint", required=True),
        *_DIMENSION_KEY_FIELDS,
        Field("window_start_utc", "timestamp", required=True),
        Field("window_end_utc", "timestamp", required=True),
        Field("avg_speed_kmh", "double"),
        Field("avg_free_flow_kmh", "double"),
        Field("avg_congestion_ratio", "double"),
        Field("min_congestion_ratio", "double"),
        Field("max_congestion_ratio", "double"),
        Field("avg_travel_time_seconds", "double"),
        Field("avg_free_flow_travel_time_seconds", "double"),
        Field("avg_travel_time_delay_seconds", "double"),
        Field("avg_travel_time_delay_minutes", "double"),
        Field("avg_speed_drop_pct", "double"),
        Field("avg_congestion_severity_score", "double"),
        Field("avg_confidence", "double"),
        Field("frc_code", "string", width=5, subject="frc"),
        Field("frc_label", "string", width=50),
        Field("congestion_level", "string", width=20),
        Field("confidence_band", "string", width=10),
        Field("road_closed_flag", "boolean"),
        Field("min_speed_kmh", "smallint", subject="speed"),
        Field("max_speed_kmh", "smallint", subject="speed"),
        Field("sample_count", "smallint", subject="count"),
        _INSERTED_AT_FIELD,
        *_LINEAGE_FIELDS,
    ),
    unique=(("date_key", "time_key", "location_sk"),),
    partition_by=("date_key",),
)

FACT_INCIDENTS = Table(
    "fact_incidents",
    (
        Field("incident_sk", "bigint", required=True),
        *_DIMENSION_KEY_FIELDS,
        Field("category_sk", "bigint", parent=DIM_CATEGORY),
        Field("window_start_utc", "timestamp", required=True),
        Field("incident_start_utc", "timestamp"),
        Field("incident_end_utc", "timestamp"),
        Field("incident_duration_minutes", "double"),
        Field("from_location", "string"),
        Field("to_location", "string"),
        Field("road_numbers", "string", width=100, subject="roads"),
        *_POSITION_FIELDS,
        _boolean_field("has_known_location"),
        Field("magnitude", "smallint"),
        Field("magnitude_label", "string", width=20),
        Field("delay_seconds", "int", required=True, default=0),
        Field("delay_minutes", "double"),
        Field("length_meters", "int", required=True, default=0),
        Field("length_km", "double"),
        _boolean_field("is_road_closure"),
        _boolean_field("is_active_at_ingestion", default=True),
        _INSERTED_AT_FIELD,
        *_LINEAGE_FIELDS,
        Field("source_category", "string", is_trace=True),
    ),
    partition_by=("date_key",),
)

DIMENSIONS = (DIM_TIME, DIM_DATE, DIM_LOCATION, DIM_CATEGORY)
FACTS = (FACT_FLOW, FACT_INCIDENTS)
STAR_SCHEMA = DIMENSIONS + FACTS
