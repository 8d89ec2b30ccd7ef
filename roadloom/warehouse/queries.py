"""Dimension and fact jobs. Each builds a Parquet warehouse in `work_dir` and can be rerun in the same directory."""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadloom.functions.geo import point_geometry
from roadloom.functions.times import date_from_timestamp
from roadloom.lake.flow import closed_windows, finalized_windows, flow_windows
from roadloom.session import run_concurrently
from roadloom.sources.dataset import Dataset, Source, open_source
from roadloom.sources.storage import resolve_job_folder, materialize
from roadloom.sources.versioned import save_table
from roadloom.streaming.runner import StreamConfig, for_each_batch, await_queries
from roadloom.warehouse.calendar import Calendar, build_dim_date
from roadloom.warehouse.constraints import conform_to_schema
from roadloom.warehouse.locations import (
    CATCHMENT_RADIUS_M,
    VERSION_COLUMNS,
    apply_changes,
    get_current_versions_by_name,
    seed_locations,
    with_version_as_of,
)
from roadloom.warehouse.model import (
    DIM_CATEGORY,
    DIM_DATE,
    DIM_LOCATION,
    DIM_TIME,
    FACT_FLOW,
    FACT_INCIDENTS,
    FACTS,
    STAR_SCHEMA,
    Table,
)
from roadloom.warehouse.road_classes import propose_edits
from roadloom.warehouse.stores import ParquetWarehouse

# Each dimension's natural key and a predicate for the rows that the setup report counts separately.
_DIMENSION_SUMMARY_EXPRS = {
    DIM_TIME.name: ("time_key", "is_peak_am OR is_peak_pm"),
    DIM_DATE.name: ("date_key", "is_public_holiday"),
    DIM_LOCATION.name: ("location_key", "is_current"),
    DIM_CATEGORY.name: ("category_raw", "causes_road_closure"),
}


def dim_date_build(spark: SparkSession, source: Source) -> DataFrame:
    """Build the date dimension, flagging the public holidays in `calendar_periods`."""
    return build_dim_date(open_source(spark, source).read("calendar_periods"))


def road_class_edits(spark: SparkSession, source: Source) -> DataFrame:
    """Propose location changes where the feed's road class persistently differs from the dimension's."""
    dataset = open_source(spark, source)
    return propose_edits(
        dataset.read("flow_readings"),
        dataset.read("location_versions"),
        dataset.read("location_changes"),
    )


def current_location_geometry(spark: SparkSession, source: Source) -> DataFrame:
    """Return every location version flagged as current, with its point geometry."""
    current_df = (
        open_source(spark, source).read("location_versions").filter("is_current")
    )
    geometry = point_geometry().alias("geom")
    return current_df.select(
        "location_sk", "location_key", "location_name", "city", "lat", "lon", geometry
    )


def flow_location_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Join each flow window to the location version valid on its date and to the current version's surrogate key."""
    dataset = open_source(spark, source)
    versions = dataset.read("location_versions")
    windows = flow_windows(dataset.read("flow_readings"))
    speeds = windows.select(
        "location_name", "window_start", "sample_count", "avg_speed_kmh"
    )
    current_df = get_current_versions_by_name(
        versions, "location_sk"
    ).withColumnRenamed("location_sk", "current_location_sk")
    as_of_df = with_version_as_of(
        speeds, versions, "location_sk", "version_number", "road_type"
    )
    return as_of_df.join(current_df, "location_name", "left")


def _union_fact_tables(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Union both fact tables, adding `fact_table`, `event_date` and the `amount` used for control totals."""
    flow, incidents = (
        read_table(table).withColumns(
            {"fact_table": F.lit(table.name), "amount": F.col(amount_column)}
        )
        for table, amount_column in (
            (FACT_FLOW, "sample_count"),
            (FACT_INCIDENTS, "delay_seconds"),
        )
    )
    return flow.unionByName(incidents, allowMissingColumns=True).withColumn(
        "event_date", date_from_timestamp("window_start_utc")
    )


def _create_warehouse(spark: SparkSession, work_dir: str | None) -> ParquetWarehouse:
    return ParquetWarehouse(spark, resolve_job_folder(spark, work_dir))


def _flag_new_rows(
    current_df: DataFrame, previous_df: DataFrame, table: Table
) -> DataFrame:
    previous_max_key = previous_df.agg(F.max(table.key)).scalar()
    return current_df.withColumn(
        "is_new", F.coalesce(F.col(table.key) > previous_max_key, F.lit(True))
    )


def _select_keys_and_flags(
    warehouse: ParquetWarehouse, table: Table, is_rerun: bool
) -> DataFrame:
    natural_key, flag_expr = _DIMENSION_SUMMARY_EXPRS.get(table.name, ("NULL", "false"))
    return warehouse.read(table).selectExpr(
        f"'{table.name}' AS table_name",
        f"{is_rerun} AS is_rerun",
        f"CAST({natural_key} AS string) AS natural_key",
        f"{flag_expr} AS is_flagged",
    )
