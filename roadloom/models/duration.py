"""Predict an incident's duration from its first report."""

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadloom.functions.incidents import magnitude_label
from roadloom.functions.times import (
    MINUTE_MS,
    SLOT_MINUTES,
    parse_iso_timestamp,
    slot_from_millis,
)
from roadloom.incidents.snapshots import INCIDENT_KEY_COLUMNS, latest_slot
from roadloom.sources.storage import materialize

# Feature hashing handles unseen categories without a vocabulary. Small enough for the single-pass solver.
_HASHED_FEATURES = 512

_DEFAULT_DURATION_MINUTES = 60
_REPORTED_COLUMNS = (
    "ingested_at",
    "magnitude",
    "delay_seconds",
    "length_meters",
    "end_time",
    "time_validity",
)


def predict_durations(sightings: DataFrame, train_before_ms: int) -> DataFrame:
    """Train on incidents that ended before `train_before_ms` and score those that started at or after it.

    Durations vary multiplicatively, so the regression is fitted on log duration.
    Incidents still active in the feed have no final duration and are excluded.
    """
    features = _build_features()
    incidents = materialize(
        sightings.groupBy(*INCIDENT_KEY_COLUMNS)
        .agg(
            F.min(F.struct(*_REPORTED_COLUMNS)).alias("first_report"),
            F.max("ingested_at").alias("last_ingested_at"),
            (F.count_distinct(slot_from_millis()) * SLOT_MINUTES).alias(
                "actual_minutes"
            ),
        )
        .filter(slot_from_millis("last_ingested_at") < latest_slot(sightings))
        .select(
            *INCIDENT_KEY_COLUMNS,
            "first_report.*",
            "last_ingested_at",
            "actual_minutes"
        )
        .withColumns({**features, "label": F.log("actual_minutes")}),
        "durations",
    )

    train_df = incidents.filter(F.col("last_ingested_at") < train_before_ms)
    test_df = incidents.filter(F.col("ingested_at") >= train_before_ms)
    if train_df.isEmpty():
        predictions = test_df.withColumn(
            "prediction", F.lit(math.log(_DEFAULT_DURATION_MINUTES))
        )
    else:
        hasher = FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=_HASHED_FEATURES
        )
        regression = LinearRegression(
            solver="normal", regParam=0.002, standardization=False
        )
        predictions = (
            Pipeline(stages=[hasher, regression]).fit(train_df).transform(test_df)
        )
    # The minimum observable duration is one 15-minute slot.
    predicted_minutes = F.greatest(F.exp("prediction"), F.lit(float(SLOT_MINUTES)))
    return predictions.select(
        *INCIDENT_KEY_COLUMNS,
        "actual_minutes",
        predicted_minutes.alias("predicted_minutes")
    )


def _build_features() -> dict[str, Column]:
    def clipped_log1p(value: Column) -> Column:
        return F.log1p(F.greatest(value, F.lit(0)))

    def minutes_until(column_name: str) -> Column:
        return (
            F.unix_millis(parse_iso_timestamp(column_name)) - F.col("ingested_at")
        ) / MINUTE_MS

    category = F.lower(F.trim("category"))
    has_future_end = F.coalesce(minutes_until("end_time") > 0, F.lit(False))
    # A report that has null key columns, or arrives long after its start time, is often a duplicate
    # of an incident tracked under another key. Such reports are poor predictors of observed duration.
    null_keys = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in INCIDENT_KEY_COLUMNS)
    )
    is_stale = F.coalesce(-minutes_until("start_time") > SLOT_MINUTES, F.lit(False))
    is_reliable = (null_keys == "") & ~is_stale
    return {
        "kind": category,
        "kind_and_end": F.concat_ws("|", category, has_future_end),
        "kind_end_and_proper": F.concat_ws("|", category, has_future_end, is_reliable),
        "gaps": null_keys,
        "gaps_and_stale": F.concat_ws("|", null_keys, is_stale),
        "grade": magnitude_label(),
        "validity": F.coalesce("time_validity", F.lit("")),
        "has_end": has_future_end,
        "log_announced": clipped_log1p(minutes_until("end_time")),
        "log_announced_if_proper": clipped_log1p(
            F.when(is_reliable, minutes_until("end_time"))
        ),
        "log_age": clipped_log1p(-minutes_until("start_time")),
        "log_delay": clipped_log1p(F.col("delay_seconds")),
        "log_length": clipped_log1p(F.col("length_meters")),
    }
