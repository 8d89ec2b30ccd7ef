"""Fact tables that support upserts: a later load replaces rows with the same natural key.

The star schema's fact tables are append-only. These two use natural keys, so late-arriving readings and
replayed batches can be merged in.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadloom.functions.times import (
    date_from_timestamp,
    date_key,
    slot_from_timestamp,
    time_key,
)
from roadloom.incidents.snapshots import (
    INCIDENT_KEY_COLUMNS,
    LATEST_COLUMNS,
    dedupe_sightings,
)
from roadloom.lake.flow import flow_windows
from roadloom.operators.merge import LINEAGE, upsert
from roadloom.schemas import INCIDENT_RECORD, build_schema
from roadloom.sources.versioned import LoadId, VersionedTable
from roadloom.warehouse.locations import get_current_versions_by_name

_FLOW_SCHEMA = build_schema(
    location_name="string",
    window_start_utc="timestamp",
    date_key="int",
    time_key="smallint",
    location_sk="bigint?",
    sample_count="bigint",
    avg_speed_kmh="double",
)
_INCIDENT_SCHEMA = build_schema(
    StructType([INCIDENT_RECORD[name] for name in INCIDENT_KEY_COLUMNS]),
    build_schema(slot_start="timestamp"),
    StructType([INCIDENT_RECORD[name] for name in LATEST_COLUMNS]),
    date_key="int",
)


class RevisableFlowFacts:
    """Average speed per location and 15-minute window.

    The merge key uses `location_name` because `location_sk` is null for all unknown locations.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, build_schema(_FLOW_SCHEMA, LINEAGE), ["date_key"]
        )

    def merge(self, readings: DataFrame, versions: DataFrame, load_id: LoadId) -> None:
        """Recompute and upsert the windows covered by `readings`, which must include all readings for those windows."""
        facts = (
            flow_windows(readings)
            .join(
                get_current_versions_by_name(versions, "location_sk"),
                "location_name",
                "left",
            )
            .withColumns(
                {
                    "date_key": date_key(date_from_timestamp()),
                    "time_key": time_key(slot_from_timestamp()),
                }
            )
            .withColumnRenamed("window_start", "window_start_utc")
        )
        upsert(
            self.table,
            facts.select(*_FLOW_SCHEMA.names),
            ["location_name", "window_start_utc"],
            load_id,
        )


class RevisableIncidentFacts:
    """One row per incident and 15-minute slot, deduplicated across bounding boxes and batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, build_schema(_INCIDENT_SCHEMA, LINEAGE), ["date_key"]
        )

    def merge(self, sightings: DataFrame, load_id: LoadId) -> None:
        """Upsert the batch's latest sighting for each key, overwriting the existing row even if that row is newer."""
        facts = dedupe_sightings(sightings).withColumn(
            "date_key", date_key(date_from_timestamp("slot_start"))
        )
        upsert(
            self.table,
            facts.select(*_INCIDENT_SCHEMA.names),
            [*INCIDENT_KEY_COLUMNS, "slot_start"],
            load_id,
        )
