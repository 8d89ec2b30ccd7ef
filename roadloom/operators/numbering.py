"""Sequential ids, ranks and running maxima without shuffling all rows into a single partition."""

import itertools
import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadloom.functions.common import position_in_partition
from roadloom.sources.storage import checkpoint


def count_rows_per_partition(df: DataFrame) -> dict[int, int]:
    """Return the row count of each non-empty partition."""
    return dict(df.groupBy(F.spark_partition_id()).count().collect())


def with_sequential_id(
    df: DataFrame, output_col: str, partition_sizes: Mapping[int, int], after: int = 0
) -> DataFrame:
    """Number rows from `after` + 1 in their current physical order.

    `partition_sizes` is the result of `count_rows_per_partition`. `df` must be checkpointed so that
    its partitioning does not change after counting.
    """
    counts = [
        partition_sizes.get(partition, 0)
        for partition in range(max(partition_sizes, default=0) + 1)
    ]
    start_id = _lookup_by_partition_id(itertools.accumulate(counts, initial=after + 1))
    return df.withColumn(output_col, start_id + position_in_partition())


def with_global_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Number rows from `after` + 1 in the given order, using a distributed sort."""
    sorted_df = checkpoint(df.orderBy(*order_by))
    return with_sequential_id(
        sorted_df, output_col, count_rows_per_partition(sorted_df), after
    )


def with_group_row_number(
    df: DataFrame, output_col: str, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a `row_number` partitioned by the non-null `group_col`, letting a large group span many tasks."""
    numbered = with_global_row_number(df, output_col, [group_col, *order_by])
    offsets = numbered.groupBy(group_col).agg(F.min(output_col).alias("_first"))
    return (
        numbered.join(offsets, group_col)
        .withColumn(output_col, F.col(output_col) - F.col("_first") + 1)
        .drop("_first")
    )


def with_preceding_max(
    df: DataFrame, output_col: str, value_col: str, order_by: str
) -> DataFrame:
    """Add the maximum of the integer `value_col` over all preceding rows in the given order; null for the first row."""
    sorted_df = checkpoint(df.orderBy(order_by))
    partition_maxima = dict(
        sorted_df.groupBy(F.spark_partition_id()).max(value_col).collect()
    )
    prefix_maxima = [None]
    for partition in range(max(partition_maxima, default=0)):
        prefix_maxima.append(
            max(
                {prefix_maxima[-1], partition_maxima.get(partition)} - {None},
                default=None,
            )
        )
    preceding_window = (
        Window.partitionBy("_partition")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeded = sorted_df.withColumns(
        {
            "_partition": F.spark_partition_id(),
            output_col: _lookup_by_partition_id(prefix_maxima),
        }
    )
    return seeded.withColumn(
        output_col, F.greatest(output_col, F.max(value_col).over(preceding_window))
    ).drop("_partition")


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum value of a surrogate key, or 0 if there are no rows."""
    return df.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]


def _lookup_by_partition_id(values: Iterable[int | None]) -> Column:
    """Index `values` by the row's partition id. JSON keeps the list a single literal for any number of partitions."""
    return F.get(
        F.from_json(F.lit(json.dumps(list(values))), "array<bigint>"),
        F.spark_partition_id(),
    )
