"""Streaming monitors. Each stores its output, state and checkpoints in its own subdirectory of `work_dir`.

Without an `interval`, a monitor processes the data that arrived since its last run, stops, and returns all
stored results. With an `interval` such as `15 minutes`, it triggers a micro-batch at that rate until stopped.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadloom.operators.copies import repeat_rows
from roadloom.sources.brokers import FolderBroker
from roadloom.sources.dataset import Source, open_source
from roadloom.sources.storage import resolve_job_folder
from roadloom.streaming import windows
from roadloom.streaming.alerts import CongestionAlerts
from roadloom.streaming.intake import LandingZone
from roadloom.streaming.matches import incident_matches
from roadloom.streaming.runner import StreamConfig, append_to_parquet, await_queries
from roadloom.streaming.silences import InactivityTracker
from roadloom.streaming.status import LiveStatus
from roadloom.streaming.tracking import Tracker

MIN_BATCH_ROWS = 1000
BACKLOG_FRACTION_PER_BATCH = 0.25

# Limits file size so that a very large batch is distributed evenly across tasks.
_MAX_FILE_ROWS = 500_000


def stream_sliding_city_windows(
    spark: SparkSession,
    source: Source,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute congestion metrics per city over one-hour windows that slide every 15 minutes."""
    dataset = open_source(spark, source)
    city_metrics = windows.rolling_city_congestion(
        dataset.stream("flow_readings"), dataset.read("monitored_points")
    )
    return _append(
        city_metrics, f"{resolve_job_folder(spark, work_dir)}/city_windows", interval
    )


def stream_dedupe_incidents(
    spark: SparkSession,
    source: Source,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate the incident stream, including duplicates from overlapping bounding boxes."""
    deduplicated_df = windows.first_sightings(
        open_source(spark, source).stream("incident_sightings")
    )
    return _append(
        deduplicated_df,
        f"{resolve_job_folder(spark, work_dir)}/first_sightings",
        interval,
    )


def stream_incident_sessions(
    spark: SparkSession,
    source: Source,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Summarize each incident session once the incident no longer appears in the feed."""
    sessions = windows.incident_sessions(
        open_source(spark, source).stream("incident_sightings")
    )
    return _append(
        sessions, f"{resolve_job_folder(spark, work_dir)}/incident_sessions", interval
    )


def stream_flow_incident_join(
    spark: SparkSession,
    source: Source,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join congested readings to incidents reported nearby at about the same time."""
    dataset = open_source(spark, source)
    pairs = incident_matches(
        dataset.stream("flow_readings"), dataset.stream("incident_sightings")
    )
    return repeat_rows(
        _append(
            pairs, f"{resolve_job_folder(spark, work_dir)}/incident_matches", interval
        ),
        "copies",
    )


def stream_live_location_status(
    spark: SparkSession,
    source: Source,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track the latest reading per location. Late readings never overwrite newer ones."""
    readings = open_source(spark, source).stream("flow_readings")
    return _run_tracker(
        LiveStatus,
        readings,
        f"{resolve_job_folder(spark, work_dir)}/location_status",
        interval,
    )


def stream_congestion_alerts(
    spark: SparkSession,
    source: Source,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Raise alerts for locations with sustained heavy congestion and record when each clears."""
    readings = open_source(spark, source).stream("flow_readings")
    return _run_tracker(
        CongestionAlerts,
        readings,
        f"{resolve_job_folder(spark, work_dir)}/alerts",
        interval,
    )


def stream_silent_locations(
    spark: SparkSession,
    source: Source,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Detect gaps of more than 45 minutes in each location's readings."""
    readings = open_source(spark, source).stream("flow_readings")
    return _run_tracker(
        InactivityTracker,
        readings,
        f"{resolve_job_folder(spark, work_dir)}/silences",
        interval,
    )


def stream_rate_limited(
    spark: SparkSession,
    source: Source,
    max_rows_per_batch: int | None = None,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest the message backlog in rate-limited batches, by default a quarter of it each, and return a summary.

    A file source cannot split a file across batches, so a first stream rewrites the backlog into files within the limit.
    """
    dataset = open_source(spark, source)
    job_dir = f"{resolve_job_folder(spark, work_dir)}/backlog"
    backlog = dataset.read("topic_messages")
    row_limit = max_rows_per_batch or max(
        MIN_BATCH_ROWS, math.ceil(backlog.count() * BACKLOG_FRACTION_PER_BATCH)
    )
    files_per_batch = max(
        FolderBroker.files_per_batch, math.ceil(row_limit / _MAX_FILE_ROWS)
    )
    broker = FolderBroker(spark, f"{job_dir}/topics", row_limit, files_per_batch)
    mirror_query = broker.start_mirroring(
        dataset.stream("topic_messages"), StreamConfig(f"{job_dir}/cutting", interval)
    )
    if not interval:
        await_queries(mirror_query)
    landing_zone = LandingZone(spark, f"{job_dir}/landing")
    await_queries(
        mirror_query,
        landing_zone.start(
            broker.subscribe(), StreamConfig(f"{job_dir}/checkpoint", interval)
        ),
    )
    return landing_zone.summary()


def _append(stream_df: DataFrame, job_dir: str, interval: str | None) -> DataFrame:
    await_queries(
        append_to_parquet(
            stream_df,
            f"{job_dir}/rows",
            StreamConfig(f"{job_dir}/checkpoint", interval),
        )
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        f"{job_dir}/rows"
    )


def _run_tracker(
    tracker_factory: Callable[[SparkSession, str], Tracker],
    stream_df: DataFrame,
    job_dir: str,
    interval: str | None,
) -> DataFrame:
    tracker = tracker_factory(stream_df.sparkSession, f"{job_dir}/rows")
    await_queries(
        tracker.start(stream_df, StreamConfig(f"{job_dir}/checkpoint", interval))
    )
    return tracker.report()
