"""Dashboard tables built from 15-minute windows, as stored in Silver or produced by `lake.flow.flow_windows`.

A location has one window per 15 minutes regardless of polling frequency, so there is no key skew here.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadloom.functions import times
from roadloom.functions.flow import is_congested
from roadloom.operators.numbering import with_group_row_number
from roadloom.warehouse.calendar import with_periods
from roadloom.warehouse.locations import get_current_versions_by_name, current_versions


def _weighted_mean(mean_col: str) -> Column:
    """Aggregate group means into the mean over all readings, weighting by `sample_count`."""
    return F.sum(F.col(mean_col) * F.col("sample_count")) / F.sum("sample_count")


def _congestion_aggregates() -> list[Column]:
    return [
        F.count("*").alias("window_count"),
        F.avg("avg_congestion_ratio").alias("avg_congestion_ratio"),
        F.avg(is_congested().cast("int")).alias("congested_share"),
    ]


def get_latest_by_location(
    windows: DataFrame, location_versions: DataFrame
) -> DataFrame:
    """Return each current location's latest window and coordinates, ranked most congested first within its city."""
    measures = ("sample_count", "avg_speed_kmh", "avg_congestion_ratio")
    latest_windows = windows.groupBy(F.col("location_name").alias("location_key")).agg(
        F.max("window_start").alias("window_start"),
        *(F.max_by(name, "window_start").alias(name) for name in measures),
    )
    locations = current_versions(
        location_versions, "location_name", "city", "lat", "lon"
    )
    joined = locations.withColumnRenamed("location_name", "location_label").join(
        latest_windows, "location_key"
    )
    ranked = with_group_row_number(
        joined, "worst_rank", "city", ["avg_congestion_ratio", "location_key"]
    )
    return ranked.select(*joined.columns, F.col("worst_rank").cast("int"))


def build_daily_profile(
    daily_flow: DataFrame, location_versions: DataFrame
) -> DataFrame:
    """Return daily speed, congestion and delay per location from `lake.flow.flow_days`, weighting readings equally."""
    return daily_flow.join(
        get_current_versions_by_name(location_versions, "location_sk"),
        "location_name",
        "left",
    ).select(
        times.date_key("event_date").alias("date_key"),
        "location_name",
        "location_sk",
        "window_count",
        "sample_count",
        "avg_speed_kmh",
        "min_speed_kmh",
        "max_speed_kmh",
        "avg_congestion_ratio",
        F.col("avg_travel_time_delay_seconds").alias("avg_delay_seconds"),
    )


def compute_level_distribution(city_windows: DataFrame) -> DataFrame:
    """Compute the count and share of each city's windows at each congestion level."""
    counts = city_windows.groupBy("city", "congestion_level").agg(
        F.count("*").alias("window_count")
    )
    return counts.withColumn(
        "share",
        F.col("window_count") / F.sum("window_count").over(Window.partitionBy("city")),
    )


def build_peak_profile(city_windows: DataFrame, periods: DataFrame) -> DataFrame:
    """Aggregate congestion by city, day type, school term and time band, weighting windows equally."""
    mean_cols = ("avg_speed_kmh", "avg_congestion_ratio")
    time_band = times.time_band(times.hour_from_timestamp()).alias("time_band")
    daily_totals = (
        city_windows.groupBy(
            "city", times.date_from_timestamp().alias("full_date"), time_band
        )
        .agg(
            F.count("*").alias("window_count"),
            *(F.sum(name).alias(name) for name in ("sample_count", *mean_cols)),
        )
        .withColumn("is_weekend", times.is_weekend("full_date"))
    )
    return (
        with_periods(daily_totals, periods)
        .groupBy("city", "day_type", "is_school_term", "time_band")
        .agg(
            F.sum("window_count").alias("window_count"),
            F.sum("sample_count").alias("sample_count"),
            *((F.sum(name) / F.sum("window_count")).alias(name) for name in mean_cols),
        )
    )


def build_typical_day_profile(
    city_windows: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Aggregate each city's weekday and weekend congestion by the time dimension's 15-minute slots."""
    slot_keys = [
        times.is_weekend(times.date_from_timestamp()).alias("is_weekend"),
        times.time_key(times.slot_from_timestamp()).alias("time_key"),
    ]
    slots = city_windows.groupBy("city", *slot_keys).agg(*_congestion_aggregates())
    labels = dim_time.select(
        "time_key",
        "period_label",
        (F.col("is_peak_am") | F.col("is_peak_pm")).alias("is_peak"),
    )
    return slots.join(labels, "time_key").select(
        "city", "is_weekend", *labels.columns, *slots.columns[3:]
    )


def build_weekly_profile(city_windows: DataFrame, time_zone: str) -> DataFrame:
    """Build each city's weekday-by-hour heat map in `time_zone`, an offset or a name such as `Africa/Cairo`."""
    # Shift the timestamp and then read it as UTC so the result does not depend on the session time zone.
    local_time = F.from_utc_timestamp("window_start", time_zone)
    return city_windows.groupBy(
        "city",
        times.iso_weekday(times.date_from_timestamp(local_time)).alias("day_of_week"),
        times.hour_from_timestamp(local_time).alias("local_hour"),
    ).agg(*_congestion_aggregates())


def build_city_timeline(
    city_windows: DataFrame, closed: str = "road_closed_flag"
) -> DataFrame:
    """Aggregate congestion by city and 15-minute window, weighting locations equally.

    `closed` names the column that flags windows with a road closure.
    """
    return city_windows.groupBy("city", "window_start").agg(
        F.count("*").alias("locations"),
        F.count_if(is_congested()).alias("congested_locations"),
        F.count_if(closed).alias("closed_locations"),
        F.avg("avg_congestion_ratio").alias("avg_congestion_ratio"),
        F.min(F.struct("avg_congestion_ratio", "location_name"))["location_name"].alias(
            "worst_location"
        ),
    )


def build_congestion_rollup(
    windows: DataFrame, location_versions: DataFrame
) -> DataFrame:
    """Roll up speed and delay by city, zone and road type, with all subtotals. `depth` counts the grouping columns."""
    rollup_cols = ("city", "area_zone", "road_type")
    aggregates = [
        F.sum("sample_count").alias("sample_count"),
        F.count("*").alias("locations"),
        _weighted_mean("avg_speed_kmh").alias("avg_speed_kmh"),
        _weighted_mean("avg_delay_seconds").alias("avg_delay_seconds"),
    ]
    rolled_up = (
        windows.withColumnRenamed("avg_travel_time_delay_seconds", "avg_delay_seconds")
        .groupBy("location_name")
        .agg(*aggregates)
        .join(
            get_current_versions_by_name(location_versions, *rollup_cols),
            "location_name",
            "left",
        )
        .rollup(*rollup_cols)
        .agg(
            *aggregates,
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
        )
    )
    return rolled_up.select("depth", *rolled_up.columns[:-1])


def rank_worst_locations(city_windows: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` locations per city and day, ranked by time spent congested."""
    group_cols = ["city", "event_date"]
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("congested_minutes"), "lowest_ratio", "location_name"
    )
    return (
        city_windows.groupBy(
            "city", times.date_from_timestamp().alias("event_date"), "location_name"
        )
        .agg(
            (F.count_if(is_congested()) * times.SLOT_MINUTES).alias(
                "congested_minutes"
            ),
            F.count("*").alias("window_count"),
            F.min("avg_congestion_ratio").alias("lowest_ratio"),
        )
        .filter(F.col("congested_minutes") > 0)
        # Spark applies the rank limit within each task before the shuffle, so large cities do not cause skew.
        .withColumn("worst_rank", F.row_number().over(rank_window))
        .filter(F.col("worst_rank") <= top_n)
        .select(
            *group_cols,
            "worst_rank",
            "location_name",
            "congested_minutes",
            "window_count",
            "lowest_ratio",
        )
    )
