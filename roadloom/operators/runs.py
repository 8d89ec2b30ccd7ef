"""Gaps and islands: maximal runs of consecutive rows with equal values in each key's series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def find_runs(
    df: DataFrame,
    key: str,
    position_col: str,
    *,
    block_width: int,
    alike: Sequence[str] = (),
    max_step: int | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Collapse rows into runs. `df` must be unique on `key` and the integer `position_col`.

    A run continues while the `alike` columns stay equal and positions advance by at most `max_step`.
    The result has `key`, `alike`, `first`, `last`, `length` and `next_first` (the start of the key's next
    run). `keep` filters the returned runs and may reference any of those columns except `next_first`.

    To avoid processing a key's whole series in one task, runs are first found within blocks of `block_width`
    positions. Only the first and last run of each block are then merged across block boundaries.
    """
    keep = F.lit(True) if keep is None else keep

    def continues_run(window: WindowSpec) -> Column:
        step = F.col("first") - F.lag("last").over(window)
        condition = step.isNotNull() if max_step is None else step <= max_step
        for name in alike:
            condition &= F.col(name).eqNullSafe(F.lag(name).over(window))
        return condition

    block_window = Window.partitionBy(key, "_block").orderBy("last")
    single_row_runs = df.select(
        key,
        *alike,
        F.col(position_col).alias("first"),
        F.col(position_col).alias("last"),
        F.lit(1).alias("length"),
        F.lit(None).alias("next_first"),
        F.floor(F.col(position_col) / block_width).alias("_block"),
    )
    partial_runs = _merge_partial_runs(
        single_row_runs, block_window, continues_run(block_window)
    )

    # Interior runs are final and stay partitioned by block. A key's boundary runs share a null `_lane` for merging.
    is_block_start = F.col("_rows_before") == 0
    is_interior = ~is_block_start & F.isnotnull("next_first")
    merge_window = Window.partitionBy(key, "_lane").orderBy("last")
    candidate_runs = partial_runs.filter(~is_interior | keep).withColumn(
        "_lane", F.when(is_interior, F.col("_block"))
    )
    runs = _merge_partial_runs(
        candidate_runs, merge_window, is_block_start & continues_run(merge_window)
    )
    return runs.filter(keep).drop("_block", "_lane", "_rows_before")


def _merge_partial_runs(
    partial_runs: DataFrame, window: WindowSpec, is_continuation: Column
) -> DataFrame:
    """Merge each partial run with the previous one where `is_continuation`, and add the row offset `_rows_before`.

    The last partial run is extended to cover the merged run. Unlike grouping, this needs no in-memory table of runs.
    """
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_run_start = F.col("_starts")
    window_cols = {
        "_starts": ~F.coalesce(is_continuation, F.lit(False)),
        "_rows_so_far": F.sum("length").over(cumulative),
        "next_first": F.coalesce("next_first", F.lead("first").over(window)),
    }
    boundary_cols = {
        "first": F.max(F.when(is_run_start, F.col("first"))).over(cumulative),
        "_rows_before": F.max(
            F.when(is_run_start, F.col("_rows_so_far") - F.col("length"))
        ).over(cumulative),
        "_ends": F.lead(is_run_start, default=True).over(window),
    }
    return (
        partial_runs.withColumns(window_cols)
        .withColumns(boundary_cols)
        .filter("_ends")
        .withColumn("length", F.col("_rows_so_far") - F.col("_rows_before"))
        .drop("_starts", "_rows_so_far", "_ends")
    )
