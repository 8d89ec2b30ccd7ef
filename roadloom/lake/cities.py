"""City lookups for monitored points and bounding boxes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadloom.operators.joins import join_lookup

UNKNOWN_CITY = "unknown"


def city_or_unknown() -> Column:
    """Return `city`, defaulting to `UNKNOWN_CITY` when null."""
    return F.coalesce("city", F.lit(UNKNOWN_CITY))


def with_city(
    df: DataFrame, locations: DataFrame, join_key: str = "location_name"
) -> DataFrame:
    """Add `city` from `locations` using an exact match on `join_key`."""
    return join_lookup(df, locations.select(join_key, "city"), join_key).withColumn(
        "city", city_or_unknown()
    )


def windows_with_city(windows: DataFrame, points: DataFrame) -> DataFrame:
    """Add `city` to windowed aggregates.

    Unlike `with_city`, this needs no skew handling: a location's window count does not grow with polling frequency.
    """
    cities = points.select("location_name", "city")
    return join_lookup(
        windows, cities, "location_name", has_busy_keys=False
    ).withColumn("city", city_or_unknown())
