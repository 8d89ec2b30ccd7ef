"""Detect incidents near monitored points using only flow readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadloom.functions.common import clamp
from roadloom.functions.times import (
    SLOT_MS,
    SLOTS_PER_HOUR,
    slot_from_millis,
    slot_start,
)
from roadloom.models.history import (
    clipped_ratio,
    lookback_window,
    with_baseline_slowdown,
)
from roadloom.models.linear import fit_logistic
from roadloom.sources.sizes import limit_split_size
from roadloom.sources.storage import materialize
from roadloom.spatial.impact import slots_with_incident

_FEATURES = [
    "slowdown",
    "slowdown_root",
    "closed",
    "confidence",
    "network",
    "usual",
    "excess",
    "excess_root",
    "recent",
]


def detect_incidents(
    readings: DataFrame,
    sightings: DataFrame,
    points: DataFrame,
    train_before_ms: int,
    radius_m: float = 300,
) -> DataFrame:
    """Train on windows before `train_before_ms` and predict the incident probability for each later window.

    The main signal is slowdown above the baseline for the location and time, since rush hours are
    slow even without incidents. Sightings are used only as labels.
    """
    first_test_slot = train_before_ms // SLOT_MS
    labels = slots_with_incident(sightings, points, radius_m).withColumn(
        "is_label", F.lit(True)
    )
    measurements = readings.select(
        "location_name",
        slot_from_millis().alias("slot"),
        clipped_ratio().alias("ratio"),
        "road_closed",
        "confidence",
        F.lit(False).alias("is_label"),
    )
    # Label rows have null measures, so they can be aggregated with the readings. A join would sort all windows.
    series = (
        measurements.unionByName(labels, allowMissingColumns=True)
        .groupBy("location_name", "slot")
        .agg(
            F.coalesce(1 - F.avg("ratio"), F.lit(0.0)).alias("slowdown"),
            F.avg(F.col("road_closed").cast("int")).alias("closed"),
            F.avg(clamp(F.col("confidence"), 0.0, 1.0)).alias("confidence"),
            F.bool_or("is_label").alias("has_incident"),
            F.bool_or(~F.col("is_label")).alias("has_readings"),
        )
        .filter("has_readings")
        .join(points.select("location_name"), "location_name")
    )
    derived_features = {
        "slowdown_root": F.sqrt("slowdown"),
        "excess_root": F.sqrt("excess"),
        "recent": F.avg("excess").over(lookback_window(-SLOTS_PER_HOUR, 0)),
    }
    examples = (
        with_baseline_slowdown(series, first_test_slot, min_age_slots=1)
        .withColumn(
            "excess", F.greatest(F.col("slowdown") - F.col("usual"), F.lit(0.0))
        )
        .withColumns(derived_features)
        .select("location_name", "slot", "has_incident", *_FEATURES)
    )
    with limit_split_size(readings):
        examples = materialize(examples, "detection")

    is_training = F.col("slot") < first_test_slot
    model = fit_logistic(examples.filter(is_training), _FEATURES, F.col("has_incident"))
    return examples.filter(~is_training).select(
        "location_name",
        slot_start().alias("window_start"),
        "has_incident",
        model.probability().alias("incident_probability"),
    )
