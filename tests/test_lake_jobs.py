"""Tests for jobs that persist their outputs between runs and for queries that read from the lake."""

import inspect
import re
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date

import pytest

from roadloom import catalog
from roadloom.lake.flow import flow_windows
from roadloom.lake.sliding import sliding_windows
from roadloom.sources.dataset import Dataset
from roadloom.streaming import queries as monitors
from roadloom.streaming.intake import LandingZone
from tests.comparison import assert_same_rows
from tests.rows import (
    at,
    deliver,
    millis_to_datetime,
    message,
    point,
    reading,
    sighting,
    collect_tuples,
)
from tests.side_by_side import run_checks_concurrently, get_selected_param_values

JOBS = {
    name: query
    for name, query in catalog.get_all_queries().items()
    if "work_dir" in inspect.signature(query).parameters
}

# These jobs are not idempotent: a second run publishes the same records again.
PUBLISHERS = {"publish_flow_feed", "publish_incident_feed", "dead_letter_route"}


@pytest.fixture(scope="module")
def two_runs(request, spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("jobs")

    def run_twice(name):
        return root / name, [
            collect_tuples(JOBS[name](spark, awkward_dir, work_dir=str(root / name)))
            for _ in range(2)
        ]

    return run_checks_concurrently(
        run_twice,
        get_selected_param_values(
            request, test_a_job_can_be_run_again_in_its_folder, "name"
        ),
    )


@pytest.mark.parametrize("name", JOBS)
def test_a_job_can_be_run_again_in_its_folder(two_runs, name):
    work_dir, (first_rows, second_rows) = two_runs[name].result()
    assert first_rows and any(work_dir.rglob("*.parquet"))
    assert_same_rows(second_rows, first_rows * 2 if name in PUBLISHERS else first_rows)


def test_backlog_job_with_trigger_interval_ingests_new_messages_within_rate_limit(
    spark, tmp_path
):
    landing = LandingZone(spark, f"{tmp_path}/work/backlog/landing")

    def send_messages(offsets):
        deliver(
            tmp_path,
            "topic_messages",
            [message("t", offset, b"") for offset in offsets],
        )

    def wait_until_landed(expected_count):
        deadline = time.monotonic() + 120
        while (
            sum(size for (size,) in collect_tuples(landing.batches.read(), "row_count"))
            < expected_count
        ):
            assert time.monotonic() < deadline and not future.done(), future.exception(
                1
            )
            time.sleep(0.3)

    send_messages(range(15))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            monitors.stream_rate_limited,
            spark,
            str(tmp_path),
            10,
            f"{tmp_path}/work",
            "1 second",
        )
        try:
            wait_until_landed(15)
            send_messages(range(15, 20))
            wait_until_landed(20)
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    ((row_count, max_batch_size),) = collect_tuples(
        future.result(), "row_count", "largest_batch_rows"
    )
    assert row_count == 20 and max_batch_size <= 10


def test_sliding_window_matches_tumbling_window_when_slide_equals_length(
    spark, awkward_dir
):
    readings = Dataset(spark, awkward_dir).read("flow_readings")
    tumbling = flow_windows(readings)
    assert_same_rows(
        collect_tuples(sliding_windows(readings, length_slots=1), *tumbling.columns),
        collect_tuples(tumbling),
    )
