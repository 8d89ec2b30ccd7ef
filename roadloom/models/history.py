"""Point-in-time historical baselines for each location."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadloom.functions import times
from roadloom.functions.common import clamp

# Weight of the network prior. A location's own history for an hour dominates beyond this many windows.
_PRIOR_WINDOWS = 3


def clipped_ratio() -> Column:
    """Clip the speed ratio to [0, 1] to limit the effect of faulty speeds. Nulls are preserved."""
    return clamp(F.col("congestion_ratio").cast("double"), 0.0, 1.0)


def lookback_window(start: int, end: int, *partition_columns: str) -> WindowSpec:
    """Return a window over relative slots `start` to `end`, partitioned by location and `partition_columns`."""
    return (
        Window.partitionBy("location_name", *partition_columns)
        .orderBy("slot")
        .rangeBetween(start, end)
    )


def with_baseline_slowdown(
    series: DataFrame, first_test_slot: int, min_age_slots: int
) -> DataFrame:
    """Add two baseline columns to a series of `location_name`, `slot` and `slowdown` (1 - ratio).

    `network` is the mean across all locations by time of day and day type (weekday or weekend), computed
    from slots before `first_test_slot`. `usual` is the location's mean for the same hour on earlier days
    of the same type, shrunk toward the network baseline when history is sparse. It uses only windows at
    least `min_age_slots` old.
    """
    start = times.slot_start()
    join_keys = ["is_weekend", "time_key"]
    series_with_time = series.withColumns(
        {
            "hour": times.hour_from_timestamp(start),
            "is_weekend": times.is_weekend(times.date_from_timestamp(start)),
            "time_key": times.time_key("slot"),
        }
    )
    train_df = series_with_time.filter(F.col("slot") < first_test_slot)
    network_profile = train_df.groupBy(*join_keys).agg(
        F.avg("slowdown").alias("network")
    )

    history = lookback_window(Window.unboundedPreceding, -min_age_slots)
    same_hour = lookback_window(
        Window.unboundedPreceding,
        -max(min_age_slots, times.SLOTS_PER_HOUR),
        "hour",
        "is_weekend",
    )
    location_scale = F.coalesce(
        (F.sum("slowdown").over(history) + 1) / (F.sum("network").over(history) + 1),
        F.lit(1.0),
    )
    smoothed_sum = (
        F.coalesce(F.sum("slowdown").over(same_hour), F.lit(0.0))
        + F.col("prior") * _PRIOR_WINDOWS
    )
    return (
        # The profile has at most 2 x 96 rows, so it is safe to broadcast.
        series_with_time.join(F.broadcast(network_profile), join_keys, "left")
        .fillna({"network": 0.0})
        .withColumn("prior", F.col("network") * location_scale)
        .withColumn(
            "usual",
            smoothed_sum / (F.count("slowdown").over(same_hour) + _PRIOR_WINDOWS),
        )
        .select(*series.columns, "network", "usual")
    )
