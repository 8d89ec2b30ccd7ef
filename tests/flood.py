"""Run queries on skewed tables dominated by duplicates of one row, and collect their Spark job metrics.

The queries run in a session in a separate process so that its event log contains only their plans and tasks.
"""

import json
import multiprocessing
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ProcessPoolExecutor
from dataclasses import dataclass, field
from pathlib import Path

from roadloom.feeds.messages import FLOW
from roadloom.session import build_session
from tests import plain_avro, rows
from tests.awkward import PERIOD_STARTS, generate_edge_case_tables
from tests.conftest import SESSION_SETTINGS
from tests.side_by_side import run_checks_concurrently

SKEW_FILE_COUNT = 8
COPIES_PER_FILE = 4000
SMALL_TASK_BYTES = 8192

FORBIDDEN_OPERATORS = {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"}


@dataclass
class QueryMetrics:
    """Physical plan operators and shuffle metrics for one query, parsed from the event log."""

    operators: set[str] = field(default_factory=set)
    most_rows_shuffled_to_a_task: int = 0

    def assert_scales(self) -> None:
        """Assert that the query uses scalable operators and handles skew.

        Plans must not contain Cartesian products, nested loop joins or row-at-a-time Python UDFs, and no single
        task may receive most of the skewed rows in a shuffle.
        """
        assert self.operators and not self.operators & FORBIDDEN_OPERATORS, self
        assert (
            self.most_rows_shuffled_to_a_task < SKEW_FILE_COUNT * COPIES_PER_FILE * 0.7
        ), self


def measure_queries_under_skew(
    queries: Mapping[str, Callable], gathering: Collection[str], work_dir: Path
) -> dict[str, QueryMetrics]:
    """Run the queries on skewed tables and return their metrics, keyed by query name.

    `gathering` names the queries that write every row, shuffled by date. Spark splits skewed partitions by byte
    size, and the duplicate rows take up few bytes, so these queries run with a target partition size scaled down
    to match the test tables.
    """
    data_dir = work_dir / "tables"
    log_dir = work_dir / "events"
    log_dir.mkdir()
    write_skewed_tables(data_dir)
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(
            run_logged, queries, gathering, str(data_dir), str(log_dir)
        ).result()
    (log_path,) = log_dir.glob("local-*")
    return parse_event_log(log_path)


def write_skewed_tables(data_dir: Path) -> None:
    # Keep this low-speed reading hours from any sighting so no result holds the cross product of the two hot keys.
    reading = rows.reading("busy", PERIOD_STARTS[0] - 300 * rows.MINUTE_MS, speed=10)
    tables = generate_edge_case_tables()
    hot_key_rows = {
        "flow_readings": reading,
        "incident_sightings": rows.sighting(
            PERIOD_STARTS[1] - 300 * rows.MINUTE_MS, road_numbers="A1"
        ),
        "topic_messages": rows.message(FLOW.topic, 0, plain_avro.frame(reading, FLOW)),
        "location_changes": tables["location_changes"][0],
    }
    for name, table in tables.items():
        rows.deliver(data_dir, name, table)
    for name, row in hot_key_rows.items():
        for _ in range(SKEW_FILE_COUNT):
            rows.deliver(data_dir, name, [row] * COPIES_PER_FILE)


def run_logged(
    queries: Mapping[str, Callable],
    gathering: Collection[str],
    tables: str,
    log_folder: str,
) -> None:
    event_log_settings = {
        "enabled": "true",
        "dir": log_folder,
        "compress": "false",
        "rolling.enabled": "false",
    }
    spark = build_session(
        "roadloom flood",
        SESSION_SETTINGS
        | {f"spark.eventLog.{k}": v for k, v in event_log_settings.items()},
    )
    spark.sparkContext.setLogLevel("OFF")

    small_partition_session = spark.newSession()
    for setting in (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    ):
        small_partition_session.conf.set(
            f"spark.sql.adaptive.{setting}", str(SMALL_TASK_BYTES)
        )

    def run_query(name):
        spark.sparkContext.setLocalProperty("query", name)
        queries[name](
            small_partition_session if name in gathering else spark, tables
        ).write.format("noop").mode("append").save()

    futures = run_checks_concurrently(run_query, list(queries))
    failures = {
        name: repr(future.exception())
        for name, future in futures.items()
        if future.exception()
    }
    spark.stop()
    assert not failures, failures


def operators_in(plan: dict) -> set[str]:
    return {plan["nodeName"]}.union(*map(operators_in, plan["children"]))


def parse_event_log(path: Path) -> dict[str, QueryMetrics]:
    metrics_by_query = defaultdict(QueryMetrics)
    metrics_by_stage = {}
    operators_by_execution = {}
    with path.open() as log_file:
        for event in map(json.loads, log_file):
            if "sparkPlanInfo" in event:
                operators_by_execution[str(event["executionId"])] = operators_in(
                    event["sparkPlanInfo"]
                )
            elif event["Event"] == "SparkListenerStageSubmitted":
                metrics = metrics_by_stage[event["Stage Info"]["Stage ID"]] = (
                    metrics_by_query[event["Properties"]["query"]]
                )
                metrics.operators |= operators_by_execution.get(
                    event["Properties"].get("spark.sql.execution.id"), set()
                )
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                metrics, shuffle_read = (
                    metrics_by_stage[event["Stage ID"]],
                    event["Task Metrics"]["Shuffle Read Metrics"],
                )
                max_records_read = max(
                    metrics.most_rows_shuffled_to_a_task,
                    shuffle_read["Total Records Read"],
                )
                metrics.most_rows_shuffled_to_a_task = max_records_read
    return dict(metrics_by_query)
