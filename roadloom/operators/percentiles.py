"""Exact percentiles from histograms.

Counting rows per (group, value) first is a map-side aggregation, so the cost of a skewed group
depends on its number of distinct values, not its row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def with_cumulative_counts(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count: str = "count",
) -> DataFrame:
    """Add each group's inclusive cumulative count as `rows_up_to` and its total count as `group_rows`."""
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return histogram.withColumns(
        {
            "rows_up_to": F.sum(count).over(cumulative),
            "group_rows": F.sum(count).over(unbounded),
        }
    )


def interpolated_percentile(
    value_col: str, fraction: float, over: WindowSpec | None = None
) -> Column:
    """Return an aggregate for the linearly interpolated value at 0-based position `fraction * (n - 1)`.

    If `over` is given, return a window expression instead.
    """

    def min_agg(column: Column) -> Column:
        return F.min(column) if over is None else F.min(column).over(over)

    position = fraction * (F.col("group_rows") - 1)
    lower = min_agg(
        F.when(F.col("rows_up_to") > F.floor(position), F.col(value_col))
    ).cast("double")
    upper = min_agg(F.when(F.col("rows_up_to") > F.ceil(position), F.col(value_col)))
    return lower + (upper - lower) * min_agg(position - F.floor(position))


def nearest_rank_percentile(value_col: str, fraction: float) -> Column:
    """Return an aggregate for the smallest value with at least `fraction` of the group's rows at or below it."""
    return F.min(
        F.when(F.col("rows_up_to") >= fraction * F.col("group_rows"), F.col(value_col))
    )
