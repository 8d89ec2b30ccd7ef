"""Broadcast size checks and partition sizing for tables that can grow."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadloom.session import use_default_settings

# Narrow rows expand to about 20x their compressed size when a task aggregates or sorts them.
TASK_BYTES = 8 * 1024 * 1024

# Cap the partition count, because Spark can greatly overestimate the size of a join.
_MAX_PARTITIONS = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is within the session's `spark.sql.autoBroadcastJoinThreshold`.

    Files go by Spark's size estimate. A source that has none, such as a database, is measured.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold < 0:
        return False
    if _estimated_bytes(df) <= threshold:
        return True
    if df.inputFiles():
        return False
    return (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= threshold


def limit_split_size(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily limit partition sizes so that larger scans use more tasks. Session settings take precedence."""
    spark = df.sparkSession
    settings = {
        "spark.sql.files.maxPartitionBytes": 4 * TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
    }
    # AQE coalesces small partitions, but does not split large ones for aggregations or window functions.
    num_partitions = (
        min(math.ceil(2 * _estimated_bytes(df) / TASK_BYTES), _MAX_PARTITIONS)
        if df.inputFiles()
        else 0
    )
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = (
            num_partitions
        )
    return use_default_settings(
        spark, {key: str(value) for key, value in settings.items()}
    )


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
