"""Check query plans for properties that keep jobs scalable on a large cluster."""

import re

import pytest

from roadloom import catalog

QUERIES = catalog.get_all_queries()


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_enrichment_uses_broadcast_join_without_shuffle_or_python_udfs(
    spark, sample_dir, capsys
):
    plan = capture_plan(QUERIES["enrich_flow_readings"](spark, sample_dir), capsys)
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )


def test_report_prunes_columns_and_avoids_sort_aggregates_and_joins(
    spark, sample_dir, capsys
):
    plan = capture_plan(QUERIES["week_over_week_change"](spark, sample_dir), capsys)
    assert (
        "ReadSchema: struct<ingested_at:bigint,location_name:string,congestion_ratio:float>"
        in plan
    )
    assert "SortAggregate" not in plan and "Join" not in plan


def test_filters_are_pushed_down_to_scan(spark, sample_dir, capsys):
    plan = capture_plan(QUERIES["travel_time_reliability"](spark, sample_dir), capsys)
    assert "GreaterThan(current_travel_time,0)" in plan


def test_nearest_location_uses_single_spatial_join(spark, sample_dir, capsys):
    assert (
        capture_plan(QUERIES["nearest_location"](spark, sample_dir), capsys).count(
            "location_versions.parquet"
        )
        == 1
    )
