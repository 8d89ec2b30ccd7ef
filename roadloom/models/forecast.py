"""Forecast each location's speed ratio an hour ahead."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadloom.functions.common import clamp
from roadloom.functions.times import (
    SLOT_MINUTES,
    SLOT_MS,
    SLOTS_PER_HOUR,
    slot_from_timestamp,
    slot_from_millis,
    slot_start,
)
from roadloom.models.history import (
    clipped_ratio,
    lookback_window,
    with_baseline_slowdown,
)
from roadloom.models.linear import fit_least_squares
from roadloom.sources.sizes import limit_split_size
from roadloom.sources.storage import materialize

_FEATURES = [
    "last",
    "recent",
    "usual",
    "usual_before",
    "network",
    "network_before",
    "last_rescaled",
]

# Smoothing term that stabilizes the ratio of two near-zero slowdowns.
_SLOWDOWN_FLOOR = 0.05


def forecast_ratios(
    readings: DataFrame, train_before_ms: int, horizon_slots: int = SLOTS_PER_HOUR
) -> DataFrame:
    """Train on windows before `train_before_ms` and forecast each later window that has data one horizon earlier."""
    with limit_split_size(readings):
        return _forecast(
            _build_ratio_series(readings), train_before_ms // SLOT_MS, horizon_slots
        )


def forecast_ahead(
    readings: DataFrame, horizon_slots: int = SLOTS_PER_HOUR
) -> DataFrame:
    """Train on all readings and forecast the hour after each location's latest window from the preceding hour.

    `age_minutes` is how far that window lags the latest window across all locations.
    """
    with limit_split_size(readings):
        series = materialize(_build_ratio_series(readings), "series")
    latest_slot = series.agg(F.coalesce(F.max("slot"), F.lit(0))).first()[0]
    by_location = Window.partitionBy("location_name")
    targets = series.withColumns(
        {
            "target": F.col("slot") + horizon_slots,
            "newest": F.max("slot").over(by_location),
        }
    )
    future_slots = targets.filter("target > newest").selectExpr(
        "location_name", "target AS slot"
    )
    with limit_split_size(readings):
        forecasts = _forecast(
            series.unionByName(future_slots, allowMissingColumns=True),
            latest_slot + 1,
            horizon_slots,
        )
    age_slots = (
        latest_slot + horizon_slots - F.max(slot_from_timestamp()).over(by_location)
    )
    return forecasts.drop("actual_ratio").withColumn(
        "age_minutes", age_slots * SLOT_MINUTES
    )


def _build_ratio_series(readings: DataFrame) -> DataFrame:
    return (
        readings.filter(F.isnotnull("congestion_ratio"))
        .groupBy("location_name", slot_from_millis().alias("slot"))
        .agg(F.avg(clipped_ratio()).alias("actual_ratio"))
    )


def _forecast(series: DataFrame, first_test_slot: int, horizon_slots: int) -> DataFrame:
    """Train on observed slots before `first_test_slot` and predict the remaining slots.

    The model adjusts the last observed ratio using the location and network baselines at both the
    forecast origin and the target time. A row's features use only windows at least one horizon
    earlier, so training has the same information as a live forecast.
    """
    origin_window = lookback_window(-horizon_slots, -horizon_slots)
    lag_features = {
        "naive_ratio": F.max("actual_ratio").over(origin_window),
        "usual_before": F.max("usual").over(origin_window),
        "network_before": F.max("network").over(origin_window),
        "recent": F.avg("slowdown").over(
            lookback_window(-horizon_slots - SLOTS_PER_HOUR, -horizon_slots)
        ),
    }
    baseline_growth = (F.col("network") + _SLOWDOWN_FLOOR) / (
        F.col("network_before") + _SLOWDOWN_FLOOR
    )
    examples = materialize(
        with_baseline_slowdown(
            series.withColumn("slowdown", 1 - F.col("actual_ratio")),
            first_test_slot,
            horizon_slots,
        )
        .withColumns(lag_features)
        .filter(F.isnotnull("naive_ratio"))
        .withColumn("last", 1 - F.col("naive_ratio"))
        .withColumn("last_rescaled", F.col("last") * baseline_growth)
        .select("location_name", "slot", "actual_ratio", "naive_ratio", *_FEATURES),
        "forecast",
    )

    is_training = (F.col("slot") < first_test_slot) & F.isnotnull("actual_ratio")
    delta_model = fit_least_squares(
        examples.filter(is_training),
        _FEATURES,
        F.col("actual_ratio") - F.col("naive_ratio"),
    )
    return examples.filter(~is_training).select(
        "location_name",
        slot_start().alias("window_start"),
        "actual_ratio",
        "naive_ratio",
        clamp(F.col("naive_ratio") + delta_model.score(), 0.0, 1.0).alias(
            "predicted_ratio"
        ),
    )
