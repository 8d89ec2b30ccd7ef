"""Test streaming queries over multiple input batches, stopping and restarting from the checkpoint after each."""

import itertools
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.streaming.listener import QueryProgressEvent

from roadloom.incidents.snapshots import INCIDENT_KEY_COLUMNS
from roadloom.lake.flow import finalized_windows
from roadloom.operators.copies import repeat_rows
from roadloom.sources import versioned
from roadloom.sources.brokers import FolderBroker
from roadloom.sources.dataset import Dataset
from roadloom.sources.versioned import LoadId
from roadloom.streaming import queries, sql, windows
from roadloom.streaming.alerts import CongestionAlerts
from roadloom.streaming.intake import LandingZone
from roadloom.streaming.matches import incident_matches
from roadloom.streaming.runner import (
    LateDataListener,
    StreamConfig,
    append_to_parquet,
    count_dropped_late_rows,
    await_queries,
)
from roadloom.streaming.silences import InactivityTracker
from roadloom.streaming.status import LiveStatus
from tests.comparison import assert_matches_sql, assert_same_rows, open_tables
from tests.rows import (
    MINUTE_MS,
    at,
    deliver,
    collect_dicts,
    millis_to_datetime,
    message,
    reading,
    sighting,
    read_rows,
    collect_tuples,
)


class IncrementalStreamRunner:
    """Run a streaming transformation to completion after each batch of input."""

    def __init__(self, spark, folder: Path, transformation, *tables: str):
        self.spark = spark
        self.folder = folder
        self.transformation = transformation
        self.tables = tables

    def take(self, *batches: list[dict]):
        for table, rows in zip(self.tables, batches):
            deliver(self.folder, table, rows)
        stream_df = self.transformation(
            *map(Dataset(self.spark, self.folder).stream, self.tables)
        )
        self.query = append_to_parquet(
            stream_df, f"{self.folder}/out", StreamConfig(f"{self.folder}/checkpoint")
        )
        await_queries(self.query)
        return self.spark.read.schema(stream_df.schema).parquet(f"{self.folder}/out")

    def rows_in_state(self) -> int:
        return max(
            operator.numRowsTotal for operator in self.query.lastProgress.stateOperators
        )


def test_late_reading_is_counted_only_while_its_window_is_open(spark, tmp_path, caplog):
    runner = IncrementalStreamRunner(
        spark, tmp_path, finalized_windows, "flow_readings"
    )

    def process_batch(*times):
        return collect_tuples(
            runner.take([reading(time=at(time)) for time in times]),
            "window_start",
            "sample_count",
        )

    assert process_batch("10:01", "10:05", "10:16:59.999") == []
    assert process_batch("10:06", "10:17") == [(millis_to_datetime(at("10:00")), 3)]
    assert count_dropped_late_rows(*runner.query.recentProgress) == 0
    assert process_batch("10:07", "10:20") == [(millis_to_datetime(at("10:00")), 3)]
    assert count_dropped_late_rows(*runner.query.recentProgress) == 1
    for progress in runner.query.recentProgress:
        LateDataListener().onQueryProgress(QueryProgressEvent(progress))
    assert caplog.text.count("dropped at least 1 late rows") == 1
    assert runner.rows_in_state() == 1


def test_deduplicates_across_restart_and_evicts_expired_state(spark, tmp_path):
    runner = IncrementalStreamRunner(
        spark, tmp_path, windows.first_sightings, "incident_sightings"
    )
    runner.take([sighting(at("10:01"), lat=0.0, lon=None)])
    next_batch = [
        sighting(at("10:14"), lat=-0.0, lon=None, bbox_name="other"),
        sighting(at("10:20"), lat=0.0, lon=None),
    ]
    assert collect_tuples(runner.take(next_batch), "ingested_at") == [
        (at("10:01"),),
        (at("10:20"),),
    ]
    assert runner.rows_in_state() == 1


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_deduplication_keeps_one_source_row_per_incident_and_15_minute_window(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    sightings = read_rows(folder, "incident_sightings")
    deduped_rows = collect_dicts(queries.stream_dedupe_incidents(spark, folder))

    def get_dedup_key(row):
        return repr([row[name] for name in INCIDENT_KEY_COLUMNS]), millis_to_datetime(
            row["ingested_at"] // (15 * MINUTE_MS) * 15 * MINUTE_MS
        )

    def get_key_and_values(row):
        return (
            get_dedup_key(row),
            row["ingested_at"],
            row["bbox_name"],
            row["magnitude"],
            row["delay_seconds"],
        )

    assert Counter(map(get_dedup_key, deduped_rows)) == Counter(
        set(map(get_dedup_key, sightings))
    )
    assert set(map(get_key_and_values, deduped_rows)) <= set(
        map(get_key_and_values, sightings)
    )
    assert all(row["slot_start"] == get_dedup_key(row)[1] for row in deduped_rows)


def test_session_window_spans_restart_and_closes_exactly_at_watermark(spark, tmp_path):
    runner = IncrementalStreamRunner(
        spark, tmp_path, windows.incident_sessions, "incident_sightings"
    )
    assert runner.take([sighting(at("10:00"))]).isEmpty()
    assert runner.take(
        [sighting(at("10:40"), delay_seconds=500), sighting(at("11:21:59"))]
    ).isEmpty()
    closed_df = runner.take([sighting(at("11:22"))])
    assert collect_tuples(
        closed_df, "last_seen", "sightings", "peak_delay_seconds"
    ) == [(millis_to_datetime(at("10:40")), 2, 500)]
    assert runner.rows_in_state() == 1


def test_stream_stream_join_matches_across_restart_and_evicts_state(spark, tmp_path):
    runner = IncrementalStreamRunner(
        spark, tmp_path, incident_matches, "flow_readings", "incident_sightings"
    )
    assert runner.take(
        [reading(time=at("10:50"), speed=10)], [sighting(at("10:34:59.999"))]
    ).isEmpty()
    initial_state_size = runner.rows_in_state()
    assert runner.take(
        [reading(time=at("11:04"))], [sighting(at("11:04"), lat=30.01)]
    ).isEmpty()
    matched_df = runner.take(
        [reading(time=at("11:05"))],
        [sighting(at("11:05")), sighting(at("11:05:00.001"))],
    )
    assert collect_tuples(matched_df, "reading_at", "sighted_at", "distance_m") == [
        (at("10:50"), at("11:05"), 0.0)
    ]
    final_df = runner.take(
        [reading(time=at("13:50"), speed=10)], [sighting(at("13:30"))]
    )
    assert collect_tuples(final_df) == collect_tuples(matched_df)
    assert runner.rows_in_state() == initial_state_size


def test_stream_stream_join_is_independent_of_batching_and_source_lag(
    spark, awkward_dir, tmp_path
):
    runner = IncrementalStreamRunner(
        spark, tmp_path, incident_matches, "flow_readings", "incident_sightings"
    )
    boundaries = [
        0,
        at("22:31", "2025-02-27"),
        at("22:40", "2025-02-27"),
        at("23:50", "2025-03-06"),
        2**62,
    ]
    flow_batches, incident_batches = (
        [
            [row for row in rows if start <= row["ingested_at"] < end]
            for start, end in itertools.pairwise(boundaries)
        ]
        for rows in (read_rows(awkward_dir, name) for name in runner.tables)
    )
    for batches in zip([*flow_batches, []], [[], *incident_batches]):
        pairs_df = runner.take(*batches)
    assert_matches_sql(
        repeat_rows(pairs_df, "copies"),
        open_tables(awkward_dir),
        sql.STREAM_FLOW_INCIDENT_JOIN,
    )


def compute_expected_alerts(polls):
    """Compute the expected alerts by applying the alert rule to each poll in order."""
    alerts, streak = [], 0
    for time, ratio in polls:
        streak = streak + 1 if ratio < 0.5 else 0
        if alerts and alerts[-1][1] is None:
            raised_at, _, count, min_ratio = alerts[-1]
            cleared = (raised_at, time, count, min_ratio)
            extended = (raised_at, None, count + 1, min(min_ratio, ratio))
            alerts[-1] = cleared if ratio >= 0.75 else extended
        elif streak >= 3:
            alerts.append((time, None, 1, ratio))
    return alerts


@pytest.mark.parametrize("block_minutes", [1, 4, 17, 600])
def test_alerts_are_independent_of_batching_and_block_size(
    spark, table, tmp_path, block_minutes
):
    rng = random.Random(block_minutes)
    speed_profiles = [
        [8, 16, 24, 48],
        [8, 16, 24, 40],
        [8, 16, 24, 28, 32, 40, 64],
        [8] * 20 + [4, 48],
        [32, 64],
    ]
    series = {
        f"point {n}": [
            (at("10:00") + step * MINUTE_MS, rng.choice(speed_profiles[n % 5]) / 64)
            for step in range(80)
        ]
        for n in range(40)
    }
    alerts = CongestionAlerts(spark, str(tmp_path), block_ms=block_minutes * MINUTE_MS)
    for batch_id, (start, end) in enumerate(
        [(0, 30), (29, 31), (31, 31), (31, 32), (32, 80)]
    ):
        batch = [
            reading(name, time, congestion_ratio=ratio + ratio_offset)
            for name, polls in series.items()
            for time, ratio in polls[start:end]
            for ratio_offset in (0, 0.5)
        ]
        alerts.advance(table("flow_readings", batch), LoadId("stream", batch_id))
        expected = [
            (name, *alert)
            for name, polls in series.items()
            for alert in compute_expected_alerts(polls[:end])
        ]
        assert_same_rows(collect_tuples(alerts.report()), expected)


def test_inactivity_is_reported_immediately_and_duration_is_updated_later(
    spark, table, tmp_path
):
    tracker = InactivityTracker(spark, str(tmp_path))

    def process_batch(batch_id, **time_by_location):
        batch = [reading(name, at(time)) for name, time in time_by_location.items()]
        tracker.advance(table("flow_readings", batch), LoadId("stream", batch_id))
        return collect_tuples(
            tracker.report().filter("location_name = 'quiet'"),
            "last_seen",
            "silent_seconds",
        )

    assert process_batch(0, quiet="10:00", other="10:47") == []
    assert process_batch(1, other="10:47:01") == [
        (millis_to_datetime(at("10:00")), None)
    ]
    assert process_batch(2, quiet="11:00") == [(millis_to_datetime(at("10:00")), 3600)]
    assert process_batch(3, quiet="10:59") == [(millis_to_datetime(at("10:00")), 3540)]
    assert process_batch(4, quiet="10:30", other="11:30") == [
        (millis_to_datetime(at("10:00")), 3540)
    ]


@pytest.mark.parametrize(
    "kind, order, statement",
    [
        (LiveStatus, "current_speed_kmh", sql.STREAM_LIVE_LOCATION_STATUS),
        (CongestionAlerts, "ingested_at", sql.STREAM_CONGESTION_ALERTS),
        (InactivityTracker, "ingested_at", sql.STREAM_SILENT_LOCATIONS),
    ],
    ids=["status", "alerts", "silences"],
)
def test_trackers_survive_restarts_compaction_and_replayed_batches(
    spark, awkward_dir, tmp_path, monkeypatch, kind, order, statement
):
    monkeypatch.setattr(versioned, "FOLDERS_PER_MERGE", 2)
    readings = read_rows(awkward_dir, "flow_readings")
    values = sorted({row[order] for row in readings})
    batch_id_by_value = {
        value: 3 * index // len(values) for index, value in enumerate(values)
    }
    config = StreamConfig(f"{tmp_path}/checkpoint")
    for batch_id in range(3):
        deliver(
            tmp_path,
            "flow_readings",
            [row for row in readings if batch_id_by_value[row[order]] == batch_id],
        )
        tracker = kind(spark, f"{tmp_path}/table")
        dataset = Dataset(spark, tmp_path)
        query = tracker.start(dataset.stream("flow_readings"), config)
        await_queries(query)
        tracker.advance(dataset.read("flow_readings"), LoadId(query.id, batch_id))
    assert_matches_sql(tracker.report(), open_tables(awkward_dir), statement)


@pytest.mark.parametrize("cap", [150, None])
def test_rate_limited_stream_ingests_full_backlog_within_batch_size_limit(
    spark, awkward_dir, cap
):
    messages = read_rows(awkward_dir, "topic_messages")
    ingestion_stats = collect_dicts(
        queries.stream_rate_limited(spark, awkward_dir, cap)
    )
    expected_counts = Counter((row["topic"], row["partition_no"]) for row in messages)
    assert {
        (row["topic"], row["partition_no"]): row["row_count"] for row in ingestion_stats
    } == expected_counts
    assert sum(row["value_bytes"] for row in ingestion_stats) == sum(
        len(row["msg_value"] or b"") for row in messages
    )
    ((batch_count, largest_batch_rows),) = {
        (row["batch_count"], row["largest_batch_rows"]) for row in ingestion_stats
    }
    assert largest_batch_rows <= (
        cap or 1000
    ) and batch_count * largest_batch_rows >= len(messages)


def test_rate_limited_stream_returns_no_rows_for_empty_backlog(spark, empty_dir):
    assert queries.stream_rate_limited(spark, empty_dir).isEmpty()


def test_subscription_skips_messages_before_start_time_and_resumes_past_missing_offsets(
    spark, table, tmp_path
):
    broker = FolderBroker(
        spark, f"{tmp_path}/topics", starting_at=millis_to_datetime(at("10:03"))
    )
    landing = LandingZone(spark, f"{tmp_path}/landing")
    for partition_offsets in ([(0, 1), (0, 2)], [(0, 2), (0, 3)], [(0, 9), (1, 0)]):
        messages = [
            message(
                "t",
                offset,
                b"",
                partition_no=partition,
                broker_time=millis_to_datetime(at(f"1{partition}:0{offset}")),
            )
            for partition, offset in partition_offsets
        ]
        broker.mirror(table("topic_messages", messages))
        await_queries(
            landing.start(broker.subscribe("t"), StreamConfig(f"{tmp_path}/checkpoint"))
        )
    assert collect_tuples(landing.messages.read(), "partition_no", "msg_offset") == [
        (0, 3),
        (0, 9),
        (1, 0),
    ]
    assert collect_tuples(landing.batches.read()) == [(0, 0), (1, 1), (2, 2)]


def test_starting_stream_preserves_session_config(spark, tmp_path):
    config_before = dict(spark.conf.getAll)
    IncrementalStreamRunner(spark, tmp_path, lambda df: df, "flow_readings").take(
        [reading()]
    )
    assert dict(spark.conf.getAll) == config_before
