"""The location dimension, a type 2 slowly changing dimension (SCD) that keeps every version of a location."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadloom.functions.times import date_from_timestamp
from roadloom.lake.cities import city_or_unknown
from roadloom.operators.numbering import get_max_key, with_global_row_number
from roadloom.operators.proximity import as_sites
from roadloom.schemas import INPUT_TABLES, LOCATION_ATTRIBUTES
from roadloom.warehouse.calendar import Calendar
from roadloom.warehouse.constraints import conform_to_schema, split_by_rules
from roadloom.warehouse.model import DIM_LOCATION

VERSION_COLUMNS = INPUT_TABLES["location_versions"].names

# Maximum distance for matching an incident to a location.
CATCHMENT_RADIUS_M = 2000


def _version_sort_key() -> Column:
    """Return the sort key for a location's versions: version number, with the surrogate key as tiebreaker."""
    return F.struct("version_number", "location_sk")


def _max_by_version(*columns: str) -> Column:
    """Return an aggregate expression that selects `columns` from the highest version as a struct."""
    return F.max_by(F.struct(*columns), _version_sort_key())


def current_versions(versions: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `location_key` that has a current version, with that version's `columns`.

    A corrupt history may flag several rows as current. Taking the highest version prevents duplicate facts in joins.
    """
    current_df = versions.filter(F.col("is_current") == F.lit(True))
    latest_df = current_df.groupBy("location_key").agg(
        _max_by_version(*columns).alias("version")
    )
    return latest_df.select("location_key", "version.*")


def get_current_versions_by_name(versions: DataFrame, *columns: str) -> DataFrame:
    """Return `current_versions` with `location_key` renamed to `location_name`, the flow feed's join key."""
    return current_versions(versions, *columns).withColumnRenamed(
        "location_key", "location_name"
    )


def get_current_sites(versions: DataFrame) -> DataFrame:
    """Return the keys and coordinates of current locations for the joins in `operators.proximity`."""
    return as_sites(
        current_versions(versions, "location_sk", "lat", "lon"),
        "location_key",
        "location_sk",
    )


def with_version_as_of(
    windows: DataFrame, versions: DataFrame, *columns: str
) -> DataFrame:
    """Add `columns` from the version valid on each window's date (point-in-time join), or nulls if none matches."""
    validity_ranges = _build_validity_ranges(versions, *columns)
    join_condition = (F.col("location_name") == F.col("location_key")) & _is_valid_on(
        date_from_timestamp()
    )
    return windows.join(validity_ranges, join_condition, "left").select(
        *windows.columns, "version.*"
    )


def _is_valid_on(day: Column) -> Column:
    return (F.col("valid_from") <= day) & (
        F.isnull("valid_to") | (F.col("valid_to") > day)
    )


def _build_validity_ranges(versions: DataFrame, *columns: str) -> DataFrame:
    """Split each key's history into non-overlapping date ranges, each with its highest valid `version`, if any."""
    ranges = versions.groupBy("location_key", "valid_from", "valid_to").agg(
        _max_by_version(*columns).alias("version"),
        F.max(_version_sort_key()).alias("precedence"),
    )
    boundary_dates = (
        versions.select(
            F.col("location_key").alias("key"),
            F.explode(F.array("valid_from", "valid_to")).alias("day"),
        )
        .dropna()
        .distinct()
    )
    next_boundary = F.lead("day").over(Window.partitionBy("key").orderBy("day"))
    return (
        boundary_dates.join(
            ranges,
            (F.col("key") == F.col("location_key")) & _is_valid_on(F.col("day")),
            "left",
        )
        .groupBy("key", "day")
        .agg(F.max_by("version", "precedence").alias("version"))
        .select("key", "day", next_boundary, "version")
        .toDF("location_key", "valid_from", "valid_to", "version")
    )


def seed_locations(
    versions: DataFrame, points: DataFrame, valid_from: date = Calendar.first_day
) -> tuple[DataFrame, DataFrame]:
    """Return initial versions for monitored points that lack one, and the points that fail validation."""
    initial_versions = versions.filter(F.col("version_number") == 1)
    candidates = points.withColumns(
        {
            "location_key": F.col("location_name"),
            "city": city_or_unknown(),
            "valid_from": F.lit(valid_from),
        }
    ).join(initial_versions.select("location_key"), "location_key", "left_anti")
    valid_df, rejected_df = split_by_rules(candidates, DIM_LOCATION)
    new_versions = with_global_row_number(
        valid_df,
        "location_sk",
        ["location_key"],
        after=get_max_key(versions, "location_sk"),
    )
    return conform_to_schema(new_versions, DIM_LOCATION), rejected_df


def apply_changes(
    versions: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply SCD type 2 changes and return the updated dimension and the rejected changes.

    A change is rejected if it is dated on or before the start of its key's latest version.
    A change that modifies an attribute expires the key's current rows and adds the next version. Only the
    highest `change_id` per key and day is used, so each window partition has at most one row per day.
    """
    attributes = LOCATION_ATTRIBUTES.names
    latest_versions = versions.groupBy("location_key").agg(
        _max_by_version("version_number", "valid_from").alias("head"),
        _max_by_version(*attributes).alias("head_state"),
    )
    is_backdated = F.coalesce(
        F.col("effective_date") <= F.col("head.valid_from"), F.lit(False)
    )
    rejected_changes = (
        changes.join(latest_versions, "location_key")
        .filter(is_backdated)
        .select(*changes.columns)
        .distinct()
    )

    date_window = Window.partitionBy("location_key").orderBy("effective_date")
    effective_changes = (
        changes.groupBy("location_key", "effective_date")
        .agg(F.max_by(F.struct(*attributes), "change_id").alias("state"))
        .join(latest_versions, "location_key", "left")
        .filter(~is_backdated)
        .withColumn(
            "state_before", F.coalesce(F.lag("state").over(date_window), "head_state")
        )
        .filter(~F.col("state").eqNullSafe(F.col("state_before")))
        .select(
            "location_key",
            (
                F.coalesce("head.version_number", F.lit(0))
                + F.row_number().over(date_window)
            ).alias("version_number"),
            "state.*",
            F.col("effective_date").alias("valid_from"),
            F.lead("effective_date").over(date_window).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )
    max_key = get_max_key(versions, "location_sk")
    new_versions = with_global_row_number(
        effective_changes,
        "location_sk",
        ["location_key", "version_number"],
        after=max_key,
    )

    first_changes = new_versions.groupBy("location_key").agg(
        F.min("valid_from").alias("changed_on")
    )
    should_expire = F.col("is_current") & F.isnotnull("changed_on")
    existing_versions = versions.join(
        first_changes, "location_key", "left"
    ).withColumns(
        {
            "valid_to": F.when(should_expire, F.col("changed_on")).otherwise(
                F.col("valid_to")
            ),
            "is_current": F.col("is_current") & ~should_expire,
        }
    )
    return (
        conform_to_schema(existing_versions, DIM_LOCATION).unionByName(
            conform_to_schema(new_versions, DIM_LOCATION)
        ),
        rejected_changes,
    )
