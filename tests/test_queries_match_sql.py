"""Check that each query with a reference SQL statement returns exactly the same rows, columns and types."""

import importlib
import importlib.util

import pytest

from roadloom import catalog
from tests.comparison import assert_matches_sql, open_tables
from tests.side_by_side import run_checks_concurrently, get_selected_param_values

QUERIES = catalog.get_all_queries()
STATEMENTS = {
    name.lower(): sql
    for area in catalog.AREAS
    if importlib.util.find_spec(f"roadloom.{area}.sql")
    for name, sql in vars(importlib.import_module(f"roadloom.{area}.sql")).items()
    if name.isupper() and name.lower() in QUERIES
}


def check(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), open_tables(data_dir), STATEMENTS[name]
    )


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir", "empty_dir"])
def comparisons(request, spark):
    data_dir = request.getfixturevalue(request.param)
    query_names = get_selected_param_values(request, test_same_result, "name")
    return run_checks_concurrently(
        lambda name: check(spark, name, data_dir), query_names
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_same_result(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "normalize_incident_responses",
        "enrich_flow_readings",
        "dim_date_build",
        "peak_period_profile",
        "weekly_local_time_profile",
        "nearest_location",
        "watermark_loss_audit",
        "latest_flow_by_location",
        "road_closure_spells",
        "stream_sliding_city_windows",
    ],
)
def test_matches_sql_with_non_default_session_config(
    spark, configure, awkward_dir, name
):
    configure(
        {
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    check(spark, name, awkward_dir)
