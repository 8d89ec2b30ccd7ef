"""The Silver flow measures over overlapping windows.

A sliding `window` would copy every reading into each window that holds it before anything is combined.
Here readings are summed once, per quarter hour. Each quarter hour then makes the windows in which it is the
first with readings: it keeps its own labels and position, and adds the sums of the quarter hours that follow.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadloom.functions.times import SLOTS_PER_HOUR, slot_from_timestamp, slot_start
from roadloom.lake.flow import (
    NULLABLE_COLUMNS,
    MEAN_COLUMNS,
    MIN_MAX_COLUMNS,
    flow_windows,
)

# Each mean and the count that its sum is divided by.
_COUNT_COLUMNS = {
    mean: f"count_{mean}" if source in NULLABLE_COLUMNS else "sample_count"
    for mean, source in MEAN_COLUMNS.items()
}


def _null_safe_sum(*values: Column) -> Column:
    return sum(F.coalesce(value, F.lit(0)) for value in values)


# The parts of a quarter hour's summary, and how those of several combine. Absent ones are null.
_PARTIAL_AGG_COMBINERS = {
    **{f"sum_{mean}": _null_safe_sum for mean in MEAN_COLUMNS},
    **{count: _null_safe_sum for count in _COUNT_COLUMNS.values()},
    **{f"min_{name}": F.least for name in MIN_MAX_COLUMNS},
    **{f"max_{name}": F.greatest for name in MIN_MAX_COLUMNS},
}


def sliding_windows(
    readings: DataFrame, length_slots: int = SLOTS_PER_HOUR
) -> DataFrame:
    """One row per location and window of `length_slots` quarter hours; a window starts every quarter hour."""
    totals = {
        f"sum_{mean}": F.coalesce(F.sum(source), F.lit(0))
        for mean, source in MEAN_COLUMNS.items()
    }
    totals |= {
        _COUNT_COLUMNS[mean]: F.count(source)
        for mean, source in MEAN_COLUMNS.items()
        if source in NULLABLE_COLUMNS
    }
    in_time = Window.partitionBy("location_name").orderBy("slot")
    onward = {
        f"onward_{step}": F.lead("summary", step).over(in_time)
        for step in range(1, max(length_slots, 2))
    }
    first_start = (
        F.greatest(F.lag("slot").over(in_time), F.col("slot") - length_slots) + 1
    )
    end = F.col("start") + length_slots

    def in_window(part: str) -> list[Column]:
        return [F.col(part), *(F.col(other)[part] for other in onward)]

    return (
        flow_windows(readings, **totals)
        .withColumn("slot", slot_from_timestamp())
        .withColumn("summary", F.struct("slot", *_PARTIAL_AGG_COMBINERS))
        .withColumns({"first_start": first_start, **onward})
        .withColumn("start", F.explode(F.sequence("first_start", "slot")))
        # Testing each summary once, and not each of its parts, keeps the generated code small enough to be compiled.
        .withColumns(
            {
                other: F.when(F.col(other)["slot"] < end, F.col(other))
                for other in onward
            }
        )
        .withColumns(
            {
                part: combine(*in_window(part))
                for part, combine in _PARTIAL_AGG_COMBINERS.items()
            }
        )
        .withColumns(
            {
                mean: F.try_divide(f"sum_{mean}", count)
                for mean, count in _COUNT_COLUMNS.items()
            }
        )
        .withColumns(
            {"window_start": slot_start("start"), "window_end": slot_start(end)}
        )
        .drop("slot", "summary", "first_start", "start", *onward, *totals)
    )
