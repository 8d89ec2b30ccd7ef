"""Test the star schema on the Parquet and in-process database backends."""

import math
from dataclasses import replace
from datetime import date
from unittest.mock import MagicMock

import pytest
from roadloom.warehouse import queries
from roadloom.warehouse.calendar import build_dim_time
from roadloom.warehouse.constraints import conform_to_schema, with_rule_violations
from roadloom.warehouse.database import SETTINGS_PREFIX, DatabaseWarehouse
from roadloom.warehouse.locations import apply_changes
from roadloom.warehouse.model import (
    DIM_LOCATION,
    DIM_TIME,
    FACT_INCIDENTS,
)
from roadloom.warehouse.road_classes import propose_edits
from roadloom.warehouse.stores import ParquetWarehouse
from tests.rows import (
    at,
    category,
    location_change,
    collect_dicts,
    millis_to_datetime,
    period,
    point,
    reading,
    sighting,
    collect_tuples,
    version,
)


@pytest.fixture(params=["parquet", "database"])
def warehouse(request, spark, tmp_path):
    if request.param == "parquet":
        yield ParquetWarehouse(spark, str(tmp_path / "gold"))
    else:
        with DatabaseWarehouse.in_process(spark) as database:
            yield database


def test_dim_time_has_96_slots_in_four_bands(spark):
    slots = collect_dicts(build_dim_time(spark))
    slot_counts = {
        band: sum(slot[f"is_{band}"] for slot in slots)
        for band in ("peak_am", "peak_pm", "overnight", "off_peak")
    }
    assert slot_counts == {
        "peak_am": 12,
        "peak_pm": 16,
        "overnight": 20,
        "off_peak": 48,
    }
    assert [
        slots[39][name] for name in ("time_key", "hour", "minute", "period_label")
    ] == [39, 9, 45, "09:45"]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    df = spark.createDataFrame(
        [("key", None)], "location_key string, is_current boolean"
    )
    assert collect_tuples(
        conform_to_schema(df, DIM_LOCATION), "version_number", "is_current", "geom"
    ) == [(1, None, None)]


def test_all_rule_violations_are_reported(spark):
    rows = [(40_000, 24, 10, "x" * 11), (None, 0, 45, None), (95, 23, 45, "𝟚" * 10)]
    validated_df = with_rule_violations(
        spark.createDataFrame(
            rows, "time_key int, hour int, minute int, period_label string"
        ),
        DIM_TIME,
    )
    assert [row["broken_rules"] for row in collect_dicts(validated_df)] == [
        "hour_out_of_range,minute_out_of_range,period_label_too_long,time_key_overflow",
        "period_label_missing,time_key_missing",
        "",
    ]


def simulate_executor_loss(spark):
    """Remove all cached blocks and shuffle outputs, as if the only executor had been replaced."""
    spark_env = spark.sparkContext._jsc.sc().env()
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_persistent_road_class_change_creates_exactly_one_new_version(table):
    daily_road_classes = {
        "rebuilt": "3113111",
        "blip": "3333331",
        "stray": "333333x",
        "edited since": "1111111",
    }
    rows = [
        reading(name, at("10:00", f"2025-03-0{day}"), frc=f"FRC{code}")
        for name, codes in daily_road_classes.items()
        for day, code in enumerate(codes, start=1)
    ]
    readings_df = table("flow_readings", rows)
    old_versions = [
        version(sk, name) for sk, name in enumerate(["rebuilt", "blip", "stray"])
    ]
    versions_df = table(
        "location_versions",
        [*old_versions, version(3, "edited since", valid_from=date(2025, 3, 6))],
    )
    pending_df = table(
        "location_changes", [location_change(41, "elsewhere", date(2025, 1, 1))]
    )
    edits_df = propose_edits(readings_df, versions_df, pending_df)
    assert collect_tuples(edits_df, "change_id", "location_key", "frc") == [
        (42, "rebuilt", "FRC1")
    ]
    assert collect_tuples(edits_df, "effective_date") == [(date(2025, 3, 5),)]
    merged_df, _ = apply_changes(versions_df, edits_df)
    assert propose_edits(readings_df, merged_df, pending_df).isEmpty()


def test_database_settings_load_from_session_config_and_repr_hides_password(
    spark, configure
):
    assert DatabaseWarehouse.from_settings(spark) is None
    # The JDBC URL and credentials are dummy test values.
    settings = {
        "url": "jdbc:postgresql://db.invalid/roads",
        "user": "loader",
        "password": "not-a-real-one",
    }
    configure({SETTINGS_PREFIX + name: value for name, value in settings.items()})
    database = DatabaseWarehouse.from_settings(spark)
    assert {"url": database.url, **database.options} == settings
    assert "not-a-real-one" not in repr(database)
    ddl = replace(
        database, column_types={"geom": "GEOMETRY(Point, 4326)"}
    ).create_statement(FACT_INCIDENTS)
    for column_ddl in (
        '"geom" GEOMETRY(Point, 4326)',
        '"road_numbers" VARCHAR(100)',
        '"delay_seconds" INTEGER DEFAULT 0 NOT NULL',
        '"inserted_at" TIMESTAMP WITH TIME ZONE DEFAULT CURRENT_TIMESTAMP NOT NULL',
    ):
        assert column_ddl in ddl


def test_in_process_database_is_rejected_on_cluster():
    cluster_spark = MagicMock(**{"sparkContext.master": "yarn"})
    with pytest.raises(ValueError, match="url"), DatabaseWarehouse.in_process(
        cluster_spark
    ):
        pass
