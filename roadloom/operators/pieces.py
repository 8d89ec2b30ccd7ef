"""Size-aware repartitioning that lets an aggregation and the subsequent partitioned write share one shuffle."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = "_piece"

# Within these bounds, shuffle partitions are sized to give one per core.
MIN_PIECE_ROWS = 10_000
MAX_PIECE_ROWS = 750_000


def repartition_by_size(
    df: DataFrame, partition_sizes: DataFrame, key: str
) -> DataFrame:
    """Repartition `df`, splitting large table partitions and combining small ones.

    `partition_sizes` has one row per table partition: its partition columns and its row `count`. The shuffle
    partition id is added as `PIECE`. Rows with the same table partition and `key` are co-located, so a grouping
    or window that includes `PIECE` needs no further shuffle.
    """
    sizes_table = partition_sizes.toArrow()
    row_counts = sizes_table["count"].to_pylist()
    rows_per_core = math.ceil(
        sum(row_counts) / df.sparkSession.sparkContext.defaultParallelism
    )
    start_ids, split_counts = _pack_partitions(
        row_counts, min(max(rows_per_core, MIN_PIECE_ROWS), MAX_PIECE_ROWS)
    )
    num_partitions = start_ids[-1] + split_counts[-1] if start_ids else 1
    plan = sizes_table.drop_columns("count")
    partition_by = plan.column_names
    for name, values in (("_first", start_ids), ("_pieces", split_counts)):
        plan = plan.append_column(name, pa.array(values, pa.int32()))
    joined = df.join(
        F.broadcast(df.sparkSession.createDataFrame(plan)), partition_by, "left"
    )
    partition_id = F.coalesce(
        F.col("_first") + F.pmod(F.hash(key), "_pieces"), F.lit(0)
    )
    return (
        joined.withColumn(PIECE, partition_id)
        .drop("_first", "_pieces")
        .repartitionById(num_partitions, PIECE)
    )


def _pack_partitions(
    row_counts: Sequence[int], max_rows: int
) -> tuple[list[int], list[int]]:
    """Return the first shuffle partition id and the number of splits for each table partition."""
    start_ids = []
    split_counts = []
    num_partitions = 0
    remaining_capacity = 0
    for row_count in row_counts:
        num_splits = math.ceil(row_count / max_rows)
        if row_count > remaining_capacity:
            num_partitions = num_partitions + num_splits
            remaining_capacity = max_rows
        remaining_capacity -= row_count
        start_ids.append(num_partitions - num_splits)
        split_counts.append(num_splits)
    return start_ids, split_counts
