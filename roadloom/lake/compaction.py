"""Compact the small files produced by frequent Bronze appends into fewer, larger files.

The streaming directory is never modified, because the Bronze stream writes to it and the Silver stream reads it.
Batch jobs use `read_compacted`, which reads each day from the compacted copy unless that copy is stale.
"""

import itertools
import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadloom.lake.layout import BRONZE_FLOW, DAY_PARTITIONS, Lake, LakeTable
from roadloom.session import clone_session
from roadloom.sources.storage import Folder
from roadloom.sources.versioned import HighWaterMarks

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Without concurrent writers, Spark sorts each task's rows by partition, even if they all go to the same one.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

_DAY_PARTITION_PATTERN = r"/year=(-?\d+)/month=(\d+)/day=(\d+)/[^/]+$"


class CompactionError(RuntimeError):
    """Raised when the compacted row counts do not match the source."""


def compact_bronze(
    lake: Lake,
    table: LakeTable,
    since: date | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact the day partitions of a streaming Bronze table that have new files, optionally from `since` onward.

    Each day's output file count is based on its size and capped at its source file count. The new files
    are committed only after every day's row count has been validated.
    """
    # Clone the session: if shared, another job's write could be planned without a sort and then run with one writer.
    lake = Lake(clone_session(lake.spark, UNSORTED_WRITES), lake.root)
    source_df = lake.read(table)
    compacted_table = lake.compacted(table)
    stale_days = _find_stale_days(lake, table, compacted_table.marks())
    if not stale_days:
        return
    bronze_df = source_df.filter(_date_key().isin(list(stale_days)))
    if since:
        bronze_df = bronze_df.filter(F.make_date(*DAY_PARTITIONS) >= since)
    daily_stats = (
        compute_daily_file_stats(bronze_df)
        .withColumn("date_key", _date_key())
        .collect()
    )
    if not daily_stats:
        return
    file_counts = {
        row.date_key: min(row.files, math.ceil(row.bytes / target_bytes))
        for row in daily_stats
    }
    file_offsets = dict(
        zip(file_counts, itertools.accumulate(file_counts.values(), initial=0))
    )

    def validate_row_counts(written_df: DataFrame) -> None:
        expected = {(row.year, row.month, row.day, row.rows) for row in daily_stats}
        actual = set(map(tuple, written_df.groupBy(*DAY_PARTITIONS).count().collect()))
        if actual != expected:
            raise CompactionError(
                f"(year, month, day, rows) differ: {sorted(actual ^ expected)}"
            )

    # Hashing the source file and row index distributes rows evenly, duplicates included, and is stable on retry.
    row_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    assigned_df = bronze_df.withColumn(
        "file_no",
        (
            _lookup_by_day(file_offsets) + F.pmod(row_hash, _lookup_by_day(file_counts))
        ).cast("int"),
    )
    compacted_table.replace_partitions(
        assigned_df.repartitionById(sum(file_counts.values()), "file_no"),
        marks={_marker_key(day): stale_days[day] for day in file_counts},
        verify=validate_row_counts,
    )


def read_compacted(lake: Lake, table: LakeTable) -> DataFrame:
    """Return the same rows as `Lake.read`, using compacted files for days with no new files since compaction."""
    compacted_table = lake.compacted(table)
    high_water_marks = compacted_table.marks()
    source_df = lake.read(table)
    is_stale = _date_key().isin(list(_find_stale_days(lake, table, high_water_marks)))
    return source_df.filter(is_stale).unionByName(
        compacted_table.read().filter(~is_stale)
    )


def compute_daily_file_stats(bronze_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `files`, `bytes`, `rows` and any extra aggregates per day from a scan of day-partitioned Parquet."""
    # The `_metadata` column is only available when the scan has at least one file.
    file_size = F.expr(
        "0L"
        if bronze_df.isEmpty()
        else "IF(_metadata.row_index = 0, _metadata.file_size, NULL)"
    )
    by_day = bronze_df.withColumn("file_size", file_size).groupBy(*DAY_PARTITIONS)
    return by_day.agg(
        F.count("file_size").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.count("*").alias("rows"),
        *extra_aggs,
    )


def build_compaction_report(lake: Lake) -> DataFrame:
    """Return control totals and before/after file counts for each compacted day of flow readings."""
    control_totals = {
        "row_count": F.count("*"),
        "locations": F.count_distinct("location_name"),
        "speed_total": F.sum("current_speed_kmh"),
        "first_ingested_at": F.min("ingested_at"),
        "last_ingested_at": F.max("ingested_at"),
    }
    before_df = compute_daily_file_stats(lake.read(BRONZE_FLOW)).select(
        *DAY_PARTITIONS, F.col("files").alias("files_before")
    )
    after_df = compute_daily_file_stats(
        lake.compacted(BRONZE_FLOW).read(),
        *(agg.alias(name) for name, agg in control_totals.items()),
    )
    return after_df.join(before_df, list(DAY_PARTITIONS)).select(
        *DAY_PARTITIONS,
        *control_totals,
        "files_before",
        F.col("files").alias("files_after"),
    )


def _find_stale_days(
    lake: Lake, table: LakeTable, high_water_marks: HighWaterMarks
) -> dict[int, int]:
    """Return the total file count of each day with uncompacted files. Relies on the stream being append-only."""
    if not Folder(lake.spark, lake.path(table)).exists():
        return {}
    # The binaryFile source does not open files unless their content is selected.
    files_df = lake.spark.read.format("binaryFile").load(lake.path(table))
    partition_cols = {
        name: F.regexp_extract("path", _DAY_PARTITION_PATTERN, n).cast("int")
        for n, name in enumerate(DAY_PARTITIONS, 1)
    }
    file_counts = (
        files_df.withColumns(partition_cols).groupBy(_date_key()).count().collect()
    )
    return {
        day: count
        for day, count in file_counts
        if count > high_water_marks.get(_marker_key(day), 0)
    }


def _marker_key(day: int) -> str:
    return f"source files of {day}"


def _date_key() -> Column:
    return F.col("year") * 10_000 + F.col("month") * 100 + F.col("day")


def _lookup_by_day(values_by_day: dict[int, int]) -> Column:
    return F.expr(
        f"map({', '.join(f'{day}, {value}' for day, value in values_by_day.items())})"
    )[_date_key()]
