"""Silver flow: enrich each reading, then aggregate by location and time window.

Streams, batch rebuilds and reports share these definitions. A report computes only the columns
it uses, because Spark prunes the other aggregates and their inputs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadloom.functions import flow
from roadloom.functions.common import round_quotient, count_set_bits
from roadloom.functions.times import (
    SLOT_MINUTES,
    day_coverage_bitmap,
    event_time,
    slot_from_millis,
    slot_start,
    utc_date,
)
from roadloom.streaming.runner import WATERMARK

# Window output columns mapped to their per-reading source columns.
MEAN_COLUMNS = {
    "avg_speed_kmh": "current_speed_kmh",
    "avg_free_flow_kmh": "free_flow_speed_kmh",
    "avg_congestion_ratio": "congestion_ratio",
    "avg_travel_time_seconds": "current_travel_time",
    "avg_free_flow_travel_time_seconds": "free_flow_travel_time",
    "avg_travel_time_delay_seconds": "travel_time_delay_seconds",
    "avg_travel_time_delay_minutes": "travel_time_delay_minutes",
    "avg_speed_drop_pct": "speed_drop_pct",
    "avg_congestion_severity_score": "congestion_severity_score",
    "avg_confidence": "confidence",
}
MIN_MAX_COLUMNS = {
    "speed_kmh": "current_speed_kmh",
    "congestion_ratio": "congestion_ratio",
}
_EARLIEST_VALUE_COLUMNS = {
    "frc_code": "frc",
    "frc_label": "frc_label",
    "congestion_level": "congestion_level",
    "confidence_band": "confidence_band",
    "road_closed_flag": "road_closed",
    "lat": "lat",
    "lon": "lon",
}

# Per-reading columns that can be null.
NULLABLE_COLUMNS = {"speed_drop_pct"}

# Possible values of each categorical per-reading column.
_CATEGORICAL_VALUES = {
    "frc_label": [*flow.ROAD_CLASS_LABELS.values(), flow.UNKNOWN_ROAD_CLASS],
    "congestion_level": [*flow.CONGESTION_LEVELS, flow.HEAVY, flow.ROAD_CLOSED],
    "confidence_band": [*flow.CONFIDENCE_BANDS, flow.LOW_CONFIDENCE],
    "road_closed": [False, True],
}


def enrich_readings(readings: DataFrame) -> DataFrame:
    """Add event time, position, labels, delay and congestion metrics to each reading. No rows are dropped."""
    ratio = flow.ratio_or_free_flow()
    delay = flow.delay_seconds()
    return readings.withColumns(
        {
            "congestion_ratio": ratio,
            "event_time": event_time(),
            **flow.reading_position(),
            "frc_label": flow.road_class_label(),
            "speed_drop_pct": flow.speed_drop_pct(),
            "travel_time_delay_seconds": delay,
            "travel_time_delay_minutes": round_quotient(delay, 60, 2),
            "congestion_severity_score": flow.severity_score(ratio),
            "congestion_level": flow.congestion_level(ratio, F.col("road_closed")),
            "confidence_band": flow.confidence_band(F.col("confidence")),
        }
    )


def flow_windows(
    readings: DataFrame, *group_columns: str, **extra: Column
) -> DataFrame:
    """Aggregate stored readings by location and 15-minute window; `extra` adds named aggregates.

    `group_columns` are included in the output and must be constant across a window's readings.
    """
    return (
        enrich_readings(readings)
        .groupBy(*group_columns, "location_name", slot_from_millis().alias("slot"))
        .agg(*_window_aggregates(), *(agg.alias(name) for name, agg in extra.items()))
        .withColumns(
            {"window_start": slot_start(), "window_end": slot_start(F.col("slot") + 1)}
        )
        .drop("slot")
    )


def final_watermark(readings: DataFrame, watermark: str = WATERMARK) -> Column:
    """Return a scalar subquery for the watermark a stream would reach after processing all stored readings."""
    return readings.agg(
        event_time(F.max("ingested_at")) - F.expr(f"INTERVAL '{watermark}'")
    ).scalar()


def closed_windows(readings: DataFrame) -> DataFrame:
    """Return the `flow_windows` that a stream would have finalized; the others may still receive readings."""
    return flow_windows(readings).filter(
        F.col("window_end") <= final_watermark(readings)
    )


def location_totals(readings: DataFrame) -> DataFrame:
    """Compute all-time metrics per location. This shuffles far fewer rows for reports with no time dimension."""
    return enrich_readings(readings).groupBy("location_name").agg(*_window_aggregates())


def flow_days(readings: DataFrame) -> DataFrame:
    """Compute metrics per location and UTC day; `window_count` is the number of 15-minute windows with readings."""
    by_day = enrich_readings(readings).groupBy(
        "location_name", utc_date().alias("event_date")
    )
    return by_day.agg(
        *_window_aggregates(),
        count_set_bits(day_coverage_bitmap()).alias("window_count"),
    )


def finalized_windows(readings: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Compute `flow_windows` on a stream. A window is emitted when the watermark reaches its end and never updated."""
    return (
        enrich_readings(readings)
        .withWatermark("event_time", watermark)
        .groupBy("location_name", F.window("event_time", f"{SLOT_MINUTES} minutes"))
        .agg(*_window_aggregates())
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .drop("window")
    )


def _window_aggregates() -> list[Column]:
    agg_exprs = [
        *(f"{_mean_sql(source)} AS {name}" for name, source in MEAN_COLUMNS.items()),
        *(
            f"{func}({source}) AS {func}_{name}"
            for name, source in MIN_MAX_COLUMNS.items()
            for func in ("min", "max")
        ),
        *(
            f"{_earliest_value_sql(source)} AS {name}"
            for name, source in _EARLIEST_VALUE_COLUMNS.items()
        ),
        "count(*) AS sample_count",
    ]
    return [F.expr(expr) for expr in agg_exprs]


def _mean_sql(column: str) -> str:
    """Build SQL for a mean. Non-nullable columns share one count, which reduces shuffle and streaming state size."""
    return (
        f"avg({column})" if column in NULLABLE_COLUMNS else f"sum({column}) / count(*)"
    )


def _earliest_value_sql(column: str) -> str:
    """Build SQL for the earliest value by (time, value). Unlike `first`, this is independent of arrival order."""
    if column not in _CATEGORICAL_VALUES:
        return f"min(struct(ingested_at, {column})).{column}"
    # Pack the timestamp and category rank into one integer, which Spark aggregates much faster than a struct.
    categories = sorted(_CATEGORICAL_VALUES[column])
    categories_sql = f"array({', '.join(map(repr, categories))})"
    packed_sql = f"ingested_at * {len(categories)} + array_position({categories_sql}, {column}) - 1"
    return f"get({categories_sql}, int(pmod(min({packed_sql}), {len(categories)})))"
