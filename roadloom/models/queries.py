"""Model queries. Those that take `train_before` train on data before that cutoff and score the data after it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from roadloom.models.detection import detect_incidents
from roadloom.models.duration import predict_durations
from roadloom.models.forecast import forecast_ahead, forecast_ratios
from roadloom.models.profiles import cluster_profiles
from roadloom.sources.dataset import Source, open_source

TRAIN_BEFORE = datetime(2025, 3, 2, tzinfo=UTC)


def congestion_forecast(
    spark: SparkSession, source: Source, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return one-hour-ahead speed ratio forecasts per location, with the actual and last observed ratios."""
    return forecast_ratios(
        open_source(spark, source).read("flow_readings"), _to_epoch_millis(train_before)
    )


def congestion_outlook(spark: SparkSession, source: Source) -> DataFrame:
    """Return each location's speed ratio forecast for the hour after its latest reading, with that reading's age."""
    return forecast_ahead(open_source(spark, source).read("flow_readings"))


def incident_duration_model(
    spark: SparkSession, source: Source, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return each incident's observed duration and the duration predicted from its first report."""
    return predict_durations(
        open_source(spark, source).read("incident_sightings"),
        _to_epoch_millis(train_before),
    )


def incident_detection_model(
    spark: SparkSession, source: Source, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return each window's probability of a nearby incident, based on flow alone, and whether one was reported."""
    tables = ("flow_readings", "incident_sightings", "monitored_points")
    return detect_incidents(
        *map(open_source(spark, source).read, tables), _to_epoch_millis(train_before)
    )


def location_profile_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Assign locations to four clusters by their daily congestion profile."""
    return cluster_profiles(open_source(spark, source).read("flow_readings"))


def _to_epoch_millis(dt: datetime) -> int:
    return int(dt.timestamp() * 1000)
