"""Test the repartitioning used to rebuild the Silver flow table while shuffling each reading only once."""

import pytest
from pyspark.sql import functions as F
from roadloom.operators import pieces
from tests.rows import at, point, reading, collect_tuples


def test_repartition_by_size_splits_large_partitions_and_coalesces_small_ones(
    spark, monkeypatch
):
    monkeypatch.setattr(pieces, "MAX_PIECE_ROWS", 1000)
    df = spark.range(4020).selectExpr("id", "if(id < 4000, 0, id) AS day")
    repartitioned_df = pieces.repartition_by_size(
        df, df.groupBy("day").count().orderBy("day"), "id"
    )
    partition_sizes = [
        size
        for _, size in collect_tuples(
            repartitioned_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert (
        partition_sizes == pytest.approx([1000, 1000, 1000, 1000, 20], rel=0.1)
        and sum(partition_sizes) == 4020
    )
