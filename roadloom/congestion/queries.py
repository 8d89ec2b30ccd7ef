"""Speed and congestion reports over the input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadloom.congestion import distributions, series, summaries
from roadloom.lake.cities import windows_with_city
from roadloom.lake.flow import flow_days, flow_windows, location_totals
from roadloom.sources.dataset import Dataset, Source, open_source
from roadloom.warehouse.calendar import build_dim_time

LOCAL_ZONE = "+02:00"


def latest_flow_by_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return each current location's latest window for the live map, ranked most congested first per city."""
    data = open_source(spark, source)
    return summaries.get_latest_by_location(
        flow_windows(data.read("flow_readings")), data.read("location_versions")
    )


def daily_location_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate speed, congestion and delay per location and day."""
    data = open_source(spark, source)
    return summaries.build_daily_profile(
        flow_days(data.read("flow_readings")), data.read("location_versions")
    )


def congestion_level_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each city's windows at each congestion level."""
    return summaries.compute_level_distribution(
        _load_city_windows(open_source(spark, source))
    )


def peak_period_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate congestion by city, time band, day type and school term."""
    data = open_source(spark, source)
    return summaries.build_peak_profile(
        _load_city_windows(data), data.read("calendar_periods")
    )


def typical_day_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate congestion by city and 15-minute slot of the day, separately for weekdays and weekends."""
    return summaries.build_typical_day_profile(
        _load_city_windows(open_source(spark, source)), build_dim_time(spark)
    )


def weekly_local_time_profile(
    spark: SparkSession, source: Source, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build each city's congestion heat map by day of week and hour, in local time."""
    return summaries.build_weekly_profile(
        _load_city_windows(open_source(spark, source)), time_zone
    )


def city_congestion_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate congestion and closures per city and 15-minute window."""
    windows = _load_city_windows(
        open_source(spark, source), was_closed=F.bool_or("road_closed")
    )
    return summaries.build_city_timeline(windows, closed="was_closed")


def congestion_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up speed and delay by city, zone and road type."""
    data = open_source(spark, source)
    return summaries.build_congestion_rollup(
        location_totals(data.read("flow_readings")), data.read("location_versions")
    )


def worst_locations_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five most congested locations per city and day."""
    return summaries.rank_worst_locations(
        _load_city_windows(open_source(spark, source))
    )


def week_over_week_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each location's daily congestion with the same 15-minute windows a week earlier."""
    return series.compare_week_over_week(_load_flow_windows(open_source(spark, source)))


def congestion_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Find continuous periods of heavy congestion at each location."""
    return series.find_congestion_episodes(
        _load_flow_windows(open_source(spark, source))
    )


def road_closure_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return the closure and reopening times of each monitored road."""
    return series.find_closure_periods(open_source(spark, source).read("flow_readings"))


def flow_gap_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Return 15-minute average speeds per location, interpolating gaps of up to an hour."""
    return series.fill_gaps(open_source(spark, source).read("flow_readings"))


def frozen_feed_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Find periods in which a location's feed kept reporting identical values."""
    return series.find_frozen_runs(open_source(spark, source).read("flow_readings"))


def travel_time_reliability(spark: SparkSession, source: Source) -> DataFrame:
    """Compute travel time reliability metrics per location and time band."""
    return distributions.compute_travel_time_reliability(
        open_source(spark, source).read("flow_readings")
    )


def speed_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Find readings whose speed is an outlier for their location and hour."""
    return distributions.detect_speed_anomalies(
        open_source(spark, source).read("flow_readings")
    )


def approx_speed_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the 15th, 50th and 85th speed percentiles per city and road class."""
    data = open_source(spark, source)
    return distributions.compute_speed_percentiles(
        data.read("flow_readings"), data.read("monitored_points")
    )


def _load_flow_windows(data: Dataset, **extra: Column) -> DataFrame:
    return flow_windows(data.read("flow_readings"), **extra)


def _load_city_windows(data: Dataset, **extra: Column) -> DataFrame:
    return windows_with_city(
        _load_flow_windows(data, **extra), data.read("monitored_points")
    )
