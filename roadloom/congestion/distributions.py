"""Percentiles and outliers of speeds and travel times.

Both are low-cardinality integers, so histograms give exact results at a lower cost than an
approximate quantile sketch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadloom.functions.flow import has_speeds
from roadloom.functions.times import is_weekend, time_band, utc_date, utc_hour
from roadloom.lake.cities import with_city
from roadloom.operators.percentiles import (
    interpolated_percentile,
    nearest_rank_percentile,
    with_cumulative_counts,
)
from roadloom.sources.storage import materialize

SPEED_PERCENTILES = (15, 50, 85)


def _filter_open_roads(readings: DataFrame) -> DataFrame:
    return readings.filter(~F.col("road_closed"))


def compute_travel_time_reliability(readings: DataFrame) -> DataFrame:
    """Compute mean, median and p95 travel times per location and time band, plus indices relative to free flow."""
    group_cols = ["location_name", "time_band"]
    histogram = (
        _filter_open_roads(readings)
        .filter(
            (F.col("current_travel_time") > 0) & (F.col("free_flow_travel_time") > 0)
        )
        .withColumns(
            {
                "time_band": time_band(utc_hour()),
                "seconds": F.col("current_travel_time"),
            }
        )
        .groupBy(*group_cols, "seconds")
        .agg(
            F.count("*").alias("count"),
            F.sum("free_flow_travel_time").alias("free_flow_total"),
        )
    )
    sample_count = F.sum("count")
    mean_seconds = (
        F.sum(F.col("seconds").cast("double") * F.col("count")) / sample_count
    )
    free_flow_seconds = F.sum("free_flow_total") / sample_count
    p95_seconds = interpolated_percentile("seconds", 0.95)
    return (
        with_cumulative_counts(histogram, group_cols, "seconds")
        .groupBy(*group_cols)
        .agg(
            sample_count.alias("sample_count"),
            mean_seconds.alias("mean_seconds"),
            interpolated_percentile("seconds", 0.5).alias("median_seconds"),
            p95_seconds.alias("p95_seconds"),
            (mean_seconds / free_flow_seconds).alias("travel_time_index"),
            (p95_seconds / free_flow_seconds).alias("planning_time_index"),
        )
    )


def detect_speed_anomalies(
    readings: DataFrame, threshold: float = 5.0, min_group_size: int = 8
) -> DataFrame:
    """Return readings more than `threshold` median absolute deviations (MAD) from their group's median speed.

    Readings are grouped by location, hour of day and weekend flag. Scores are computed per distinct
    speed, and only the few outlier speeds are joined back to the readings.
    """
    group_cols = ["location_name", "hour", "is_weekend"]
    score_cols = ["current_speed_kmh", "peer_count", "median_kmh", "mad_kmh", "score"]
    valid_readings = _filter_open_roads(readings).filter(has_speeds())
    valid_readings = valid_readings.withColumns(
        {"hour": utc_hour(), "is_weekend": is_weekend(utc_date())}
    )

    def with_median(histogram: DataFrame, value_col: str, output_col: str) -> DataFrame:
        median = interpolated_percentile(
            value_col, 0.5, over=Window.partitionBy(*group_cols)
        )
        return with_cumulative_counts(histogram, group_cols, value_col).withColumn(
            output_col, median
        )

    deviation = F.col("current_speed_kmh") - F.col("median_kmh")
    outliers = (
        valid_readings.groupBy(*group_cols, "current_speed_kmh")
        .count()
        .transform(with_median, "current_speed_kmh", "median_kmh")
        .withColumn("distance", F.abs(deviation))
        .transform(with_median, "distance", "mad_kmh")
        .withColumns(
            {
                "peer_count": F.col("group_rows"),
                "score": deviation / F.greatest("mad_kmh", F.lit(1.0)),
            }
        )
        .filter((F.col("peer_count") >= min_group_size) & (F.abs("score") > threshold))
        .select(*group_cols, *score_cols)
    )
    # Materialize the outliers so Spark knows their size and, if small, can broadcast them to avoid a shuffle.
    anomalies = valid_readings.join(
        materialize(outliers, "outliers"), [*group_cols, "current_speed_kmh"]
    )
    return anomalies.select("location_name", "ingested_at", *score_cols)


def compute_speed_percentiles(readings: DataFrame, points: DataFrame) -> DataFrame:
    """Compute the 15th, 50th and 85th percentile speeds on open roads, per city and road class."""
    group_cols = ["city", "frc"]
    valid_readings = with_city(
        _filter_open_roads(readings).filter(has_speeds()), points
    )
    return (
        with_cumulative_counts(
            valid_readings.groupBy(*group_cols, "current_speed_kmh").count(),
            group_cols,
            "current_speed_kmh",
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("sample_count"),
            *(
                nearest_rank_percentile("current_speed_kmh", p / 100).alias(f"p{p}_kmh")
                for p in SPEED_PERCENTILES
            ),
        )
    )
