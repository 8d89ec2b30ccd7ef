"""Pre-load validation of the feeds against the warehouse's row, unique key and foreign key constraints."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadloom.functions.common import as_column
from roadloom.functions.times import date_from_timestamp, date_key, event_time, utc_date
from roadloom.lake.flow import flow_windows
from roadloom.warehouse.calendar import Calendar
from roadloom.warehouse.constraints import (
    duplicate_keys,
    has_non_null_key,
    is_valid_row,
    with_rule_violations,
)
from roadloom.warehouse.model import FACT_FLOW, FACT_INCIDENTS, Table

# Maps each check name to the DataFrame to check and its key columns.
KeyChecks = Mapping[str, tuple[DataFrame, Sequence[str]]]


def validate_windows(readings: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Return candidate flow facts with `broken_rules`, computing only the columns that bad feed data can invalidate."""
    windows = flow_windows(readings).selectExpr(
        "location_name AS source_name",
        "window_start AS window_start_utc",
        "window_end AS window_end_utc",
        "frc_code",
        "min_speed_kmh",
        "max_speed_kmh",
        "sample_count",
    )
    return _validate_candidates(windows, FACT_FLOW, calendar)


def validate_sightings(
    sightings: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """Return candidate incident facts with `broken_rules`."""
    window_start = event_time().alias("window_start_utc")
    candidates = sightings.select(
        F.col("bbox_name").alias("source_name"),
        window_start,
        "magnitude",
        "road_numbers",
    )
    return _validate_candidates(candidates, FACT_INCIDENTS, calendar)


def split_valid_and_rejected(
    readings: DataFrame, sightings: DataFrame, calendar: Calendar = Calendar()
) -> tuple[DataFrame, DataFrame]:
    """Split candidate flow and incident facts into valid and rejected rows. Each row is in exactly one output."""
    windows = validate_windows(readings, calendar)
    incidents = validate_sightings(sightings, calendar)
    candidates = windows.unionByName(incidents, allowMissingColumns=True)
    return candidates.filter(is_valid_row()), candidates.filter(~is_valid_row())


def _validate_candidates(
    candidates: DataFrame, table: Table, calendar: Calendar
) -> DataFrame:
    event_date = date_from_timestamp("window_start_utc")
    with_date_key = candidates.withColumn(
        "date_key", F.when(calendar.covers(event_date), date_key(event_date))
    )
    return with_rule_violations(with_date_key, table).withColumn(
        "fact_table", F.lit(table.name)
    )


def key_conflicts(checks: KeyChecks) -> DataFrame:
    """Return each duplicate key as JSON, with its `check_name` and `row_count`."""
    conflicts = (
        duplicate_keys(df, key_columns).select(
            F.lit(name).alias("check_name"),
            F.to_json(F.struct(*key_columns)).alias("key"),
            "row_count",
        )
        for name, (df, key_columns) in checks.items()
    )
    return reduce(DataFrame.unionByName, conflicts)


def summarize_key_checks(checks: KeyChecks, conflicts: DataFrame) -> DataFrame:
    """Return one summary row per check, reusing the `key_conflicts` output to avoid shuffling the keys again."""
    row_counts = (
        df.agg(
            F.lit(name).alias("check_name"),
            F.count("*").alias("rows_checked"),
            F.count_if(~has_non_null_key(key_columns)).alias("null_key_rows"),
        )
        for name, (df, key_columns) in checks.items()
    )
    duplicate_stats = conflicts.groupBy("check_name").agg(
        F.count("*").alias("duplicate_keys"),
        F.sum(F.col("row_count") - 1).alias("surplus_rows"),
        F.max("row_count").alias("max_occurrences"),
    )
    has_any_key = (F.col("rows_checked") > F.col("null_key_rows")).cast("long")
    return (
        reduce(DataFrame.unionByName, row_counts)
        .join(duplicate_stats, "check_name", "left")
        .withColumn("max_occurrences", F.coalesce("max_occurrences", has_any_key))
        .fillna(0)
    )


def find_missing_dimension_keys(
    readings: DataFrame,
    sightings: DataFrame,
    versions: DataFrame,
    categories: DataFrame,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Return the feed dates, locations and categories that have no dimension row, with affected row counts."""
    dates = calendar.days(readings.sparkSession).select("full_date")
    locations = versions.filter("is_current").select("location_key")
    unmatched_flow = _find_unmatched_values(
        readings,
        {
            "flow_date": (utc_date(), dates),
            "flow_location": ("location_name", locations),
        },
    )
    incident_foreign_keys = {
        "incident_date": (utc_date(), dates),
        "incident_location": ("bbox_name", locations),
        "incident_category": ("category", categories.select("category_raw")),
    }
    return unmatched_flow.unionByName(
        _find_unmatched_values(sightings, incident_foreign_keys)
    )


def _find_unmatched_values(
    df: DataFrame, foreign_keys: Mapping[str, tuple[Column | str, DataFrame]]
) -> DataFrame:
    """Anti-join each foreign key against its single-column dimension table, in one pass over `df`."""

    def key_struct(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("link_name"),
            F.col(name).cast("string").alias("missing_value"),
        )

    join_keys = ["link_name", "missing_value"]
    dim_keys = [
        dim.toDF(name).select(key_struct(name).alias("link")).select("link.*")
        for name, (_, dim) in foreign_keys.items()
    ]
    return (
        df.groupBy(
            *(
                as_column(column).alias(name)
                for name, (column, _) in foreign_keys.items()
            )
        )
        .agg(
            F.count("*").alias("rows"),
            F.min("ingested_at").alias("first"),
            F.max("ingested_at").alias("last"),
        )
        .select(
            F.inline(F.array(*map(key_struct, foreign_keys))), "rows", "first", "last"
        )
        .join(reduce(DataFrame.unionByName, dim_keys), join_keys, "left_anti")
        .groupBy(*join_keys)
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("first").alias("first_ingested_at"),
            F.max("last").alias("last_ingested_at"),
        )
    )
