"""Tests for the end-to-end jobs and the CLI."""

import json
import time
from collections import Counter
from dataclasses import replace

import pytest

from roadloom import catalog, cli
from roadloom.feeds.messages import FLOW, INCIDENTS
from roadloom.lake import sql as lake_sql
from roadloom.warehouse import sql as warehouse_sql
from roadloom.warehouse.model import DIM_LOCATION, FACT_INCIDENTS
from roadloom.warehouse.stores import ParquetWarehouse
from tests import plain_avro
from tests.rows import (
    at,
    deliver,
    flow_response,
    incident_response,
    millis_to_datetime,
    message,
    reading,
    read_rows,
    collect_tuples,
    write_tables,
)

FEED_TABLES = {"flow_readings": FLOW, "incident_sightings": INCIDENTS}

OUTPUTS = {
    "bronze_flow": ("FROM flow_readings", "epoch_ms(ingested_at)", "current_speed_kmh"),
    "bronze_incidents": (
        "FROM incident_sightings",
        "epoch_ms(ingested_at)",
        "delay_seconds",
    ),
    "silver_flow": (lake_sql.SILVER_FLOW_STREAM, "window_start", "sample_count"),
    "silver_incidents": (
        lake_sql.SILVER_INCIDENT_STREAM,
        "event_time",
        "delay_seconds",
    ),
    "fact_traffic_flow": (
        warehouse_sql.GOLD_FLOW_LOAD,
        "window_start_utc",
        "sample_count",
    ),
    "fact_incidents": (
        warehouse_sql.GOLD_INCIDENT_LOAD,
        "window_start_utc",
        "delay_seconds",
    ),
}
CONTROL_TOTALS = " UNION ALL ".join(
    f"SELECT '{name}' AS output_name, {timestamp_expr}::DATE AS event_date, count(*) AS row_count,"
    f" sum({measure_column})::BIGINT AS control_total FROM ({source_sql}) GROUP BY ALL"
    for name, (source_sql, timestamp_expr, measure_column) in OUTPUTS.items()
)


def decode_feed_messages(data_dir, feed):
    return [
        record | {"broker_time": row["broker_time"]}
        for row in read_rows(data_dir, "topic_messages")
        if row["topic"] == feed.topic
        and isinstance(
            record := plain_avro.decode_message(row["msg_value"], feed), dict
        )
    ]


def test_backfill_with_default_network_maps_incidents_to_nearby_locations(
    spark, tmp_path
):
    incident = {
        "geometry": {"type": "Point", "coordinates": [31.2360, 30.0445]},
        "properties": {"iconCategory": 1},
    }
    data_dir = write_tables(
        tmp_path, incident_responses=[incident_response([incident])]
    )
    warehouse_args = ["--warehouse", f"{tmp_path}/gold"]
    assert cli.main(["bootstrap", *warehouse_args]) == 0
    assert (
        cli.main(
            [
                "backfill",
                "--data",
                data_dir,
                "--lake",
                f"{tmp_path}/lake",
                *warehouse_args,
                "--catchment-m",
                "100",
            ]
        )
        == 0
    )
    warehouse = ParquetWarehouse(spark, warehouse_args[1])
    joined_df = warehouse.read(FACT_INCIDENTS).join(
        warehouse.read(DIM_LOCATION), "location_sk"
    )
    assert collect_tuples(joined_df, "location_key") == [("tahrir_square",)]


def test_list_command_prints_each_query_once_with_description(capsys):
    cli.main(["list"])
    query_counts = Counter(
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if len(line.split()) > 3
    )
    assert query_counts == Counter(list(catalog.get_all_queries()))


def test_schemas_command_prints_fields_in_serialization_order(capsys):
    cli.main(["schemas"])
    schemas_by_topic = dict(
        line.split(" ", 1) for line in capsys.readouterr().out.splitlines()
    )
    for feed in (FLOW, INCIDENTS):
        assert [
            field["name"]
            for field in json.loads(schemas_by_topic[feed.topic])["fields"]
        ] == feed.record.names


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["no_such_query"], "no query named"),
        (["active_incidents", "--work-dir", "anywhere"], "takes no work_dir"),
        (["active_incidents", "--first-day", "2025-03-01"], "need --from-lake"),
        (["active_incidents", "--from-lake", "no/such/lake"], "no lake at"),
    ],
)
def test_query_command_rejects_invalid_or_inapplicable_arguments(
    spark, empty_dir, arguments, complaint
):
    with pytest.raises(SystemExit, match=complaint):
        cli.main(["query", *arguments, "--data", empty_dir])


def test_backfill_requires_bootstrapped_warehouse(spark, empty_dir, tmp_path):
    with pytest.raises(SystemExit, match="bootstrap"):
        cli.main(
            [
                "backfill",
                "--data",
                empty_dir,
                "--lake",
                f"{tmp_path}/lake",
                "--warehouse",
                f"{tmp_path}/gold",
            ]
        )
