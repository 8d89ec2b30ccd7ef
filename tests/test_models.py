"""Tests for models and estimates, covering accuracy on held-out data and data leakage."""

import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadloom.incidents.queries import approx_distinct_incidents
from roadloom.incidents.reports import estimate_distinct_incidents
from roadloom.models import queries
from roadloom.models.detection import detect_incidents
from roadloom.models.duration import predict_durations
from roadloom.models.forecast import forecast_ahead, forecast_ratios
from roadloom.models.profiles import cluster_profiles, build_daily_profiles
from roadloom.schemas import INCIDENT_RECORD
from roadloom.sources import sizes
from roadloom.sources.dataset import Dataset
from roadloom.sql import (
    IDENTITY_COLUMNS,
    INCIDENTS,
    READINGS,
    SIGHTINGS,
    distance_metres,
    slot_to_timestamp,
    statement,
)
from tests.comparison import assert_matches_sql, assert_same_rows, open_tables
from tests.plans import plans_of_writes
from tests.rows import (
    at,
    collect_dicts,
    millis_to_datetime,
    point,
    reading,
    sighting,
    read_rows,
    collect_tuples,
    write_tables,
)

TRAIN_TEST_CUTOFF = at("00:00", "2025-03-02")
PREDICTORS = {
    "predicted_ratio": queries.congestion_forecast,
    "predicted_minutes": queries.incident_duration_model,
    "incident_probability": queries.incident_detection_model,
}

# Reference SQL for the rows each predictor must return, excluding the prediction column.
TARGETS = {
    "predicted_ratio": statement(
        READINGS,
        """rated AS (
            SELECT location_name, slot, avg(least(greatest(ratio, 0), 1)) AS ratio
            FROM readings WHERE congestion_ratio IS NOT NULL GROUP BY ALL)""",
        f"""SELECT a.location_name, {slot_to_timestamp("a.slot")} AS window_start, a.ratio AS actual_ratio,
        b.ratio AS naive_ratio
        FROM rated a JOIN rated b ON a.location_name = b.location_name AND a.slot = b.slot + 4
        WHERE a.slot * 900000 >= {TRAIN_TEST_CUTOFF}""",
    ),
    "predicted_minutes": statement(
        SIGHTINGS,
        INCIDENTS,
        f"SELECT {IDENTITY_COLUMNS}, 15 * slots AS actual_minutes FROM incidents WHERE first_at >= {TRAIN_TEST_CUTOFF} AND NOT is_ongoing",
    ),
    "incident_probability": statement(
        READINGS,
        SIGHTINGS,
        f"""near AS (
            SELECT DISTINCT location_name, slot
            FROM sightings s JOIN monitored_points p ON {distance_metres("s", "p")} <= 300)""",
        f"""SELECT DISTINCT location_name, {slot_to_timestamp("slot")} AS window_start, near.slot IS NOT NULL AS has_incident
        FROM readings JOIN monitored_points USING (location_name) LEFT JOIN near USING (location_name, slot)
        WHERE ingested_at >= {TRAIN_TEST_CUTOFF}""",
    ),
}


@pytest.fixture(scope="module")
def history_dir(samples):
    return str(samples / "sf0.01")


def root_mean_square(errors):
    return math.sqrt(np.mean(np.square(errors)))


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("prediction", PREDICTORS)
def test_every_target_row_has_prediction_in_range(spark, request, folder, prediction):
    folder = request.getfixturevalue(folder)
    result_df = PREDICTORS[prediction](spark, folder)
    assert_matches_sql(
        result_df.drop(prediction), open_tables(folder), TARGETS[prediction]
    )
    low, high = (1, 1e6) if prediction == "predicted_minutes" else (0, 1)
    assert all(
        low <= value <= high for (value,) in collect_tuples(result_df, prediction)
    )


def test_models_predict_with_zero_or_one_training_example(table):
    points_df = table(
        "monitored_points", [{"location_name": "north_gate", "lat": 30.0, "lon": 31.0}]
    )
    for days in (["2025-03-03"], ["2025-03-01", "2025-03-03"]):
        timestamps = [
            at(time_of_day, day) for day in days for time_of_day in ("10:00", "11:00")
        ]
        readings_df = table(
            "flow_readings", [reading(time=ts, speed=30) for ts in timestamps]
        )
        sightings_df = table(
            "incident_sightings", [sighting(ts, category=str(ts)) for ts in timestamps]
        )
        assert collect_tuples(
            forecast_ratios(readings_df, TRAIN_TEST_CUTOFF), "predicted_ratio"
        ) == [(0.5,)]
        ((predicted_minutes,),) = collect_tuples(
            predict_durations(sightings_df, TRAIN_TEST_CUTOFF), "predicted_minutes"
        )
        assert predicted_minutes >= 15
        probabilities = collect_tuples(
            detect_incidents(readings_df, sightings_df, points_df, TRAIN_TEST_CUTOFF),
            "incident_probability",
        )
        assert [0 <= probability <= 1 for (probability,) in probabilities] == [
            True,
            True,
        ]


def test_forecast_outperforms_naive_baseline(spark, history_dir):
    holdout_pdf = queries.congestion_forecast(spark, history_dir).toPandas()
    model_rmse, baseline_rmse = (
        root_mean_square(holdout_pdf[column] - holdout_pdf.actual_ratio)
        for column in ("predicted_ratio", "naive_ratio")
    )
    assert model_rmse <= 0.9 * baseline_rmse


def test_forecast_ahead_matches_backtest(spark, awkward_dir, empty_dir):
    readings_df = Dataset(spark, awkward_dir).read("flow_readings")
    as_of_ms = at("00:00", "2025-03-07")
    forecast_df = forecast_ahead(readings_df.where(F.col("ingested_at") < as_of_ms))
    forecast_rows = collect_tuples(forecast_df.drop("age_minutes"))
    fresh_rows = collect_tuples(forecast_df.where("age_minutes = 0"))
    assert {start for _, start, *_ in fresh_rows} == {
        millis_to_datetime(as_of_ms + slot * 900_000) for slot in range(4)
    }
    backtest_df = forecast_ratios(readings_df, as_of_ms).where(
        F.unix_millis("window_start") < as_of_ms + 3_600_000
    )
    backtest_keys = set(collect_tuples(backtest_df, "location_name", "window_start"))
    assert len(backtest_keys) > 10
    assert_same_rows(
        [row for row in forecast_rows if row[:2] in backtest_keys],
        collect_tuples(backtest_df.drop("actual_ratio")),
    )
    assert queries.congestion_outlook(spark, empty_dir).isEmpty()


def test_forecast_ahead_covers_every_location_despite_clock_skew(table):
    readings_df = table(
        "flow_readings",
        [reading("steady", at("10:00")), reading("fast clock", at("12:00"))],
    )
    assert collect_tuples(
        forecast_ahead(readings_df), "location_name", "window_start", "age_minutes"
    ) == [
        ("fast clock", millis_to_datetime(at("13:00")), 0),
        ("steady", millis_to_datetime(at("11:00")), 120),
    ]


@pytest.mark.parametrize("share_of_fields_lost", [0, 0.03])
def test_duration_model_outperforms_geometric_mean_baseline(
    spark, history_dir, tmp_path, share_of_fields_lost
):
    rng = random.Random(1)
    nullable_fields = [field.name for field in INCIDENT_RECORD if field.nullable]
    sightings = [
        row
        | {
            name: None
            for name in nullable_fields
            if rng.random() < share_of_fields_lost
        }
        for row in read_rows(history_dir, "incident_sightings")
    ]
    data_dir = write_tables(tmp_path, incident_sightings=sightings)
    baseline_sql = statement(
        SIGHTINGS,
        INCIDENTS,
        f"SELECT geomean(15 * slots) FROM incidents WHERE last_at < {TRAIN_TEST_CUTOFF}",
    )
    ((baseline_minutes,),) = open_tables(data_dir).sql(baseline_sql).fetchall()
    holdout_pdf = queries.incident_duration_model(spark, data_dir).toPandas()
    model_log_rmse, baseline_log_rmse = (
        root_mean_square(np.log(predicted / holdout_pdf.actual_minutes))
        for predicted in (holdout_pdf.predicted_minutes, baseline_minutes)
    )
    assert model_log_rmse <= 0.75 * baseline_log_rmse


def test_detector_meets_auc_threshold_and_is_calibrated(spark, history_dir):
    holdout_pdf = queries.incident_detection_model(spark, history_dir).toPandas()
    labels = holdout_pdf.has_incident
    probabilities = holdout_pdf.incident_probability
    positives = labels.sum()
    negatives = (~labels).sum()
    roc_auc = (probabilities.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
    assert roc_auc >= 0.8
    assert root_mean_square(probabilities - labels) < root_mean_square(
        labels.mean() - labels
    )


def test_labelling_avoids_joining_all_windows_and_adds_no_windows(spark, table):
    readings_df = table(
        "flow_readings", [reading(time=at("10:00")), reading(time=at("10:15"))]
    )
    coordinates = {axis: point()[axis] for axis in ("lat", "lon")}
    sightings_df = table(
        "incident_sightings",
        [
            sighting(at(time_of_day), **coordinates)
            for time_of_day in ("10:20", "10:21", "11:00")
        ],
    )
    with plans_of_writes(spark) as plans:
        windows_df = detect_incidents(
            readings_df,
            sightings_df,
            table("monitored_points", [point()]),
            TRAIN_TEST_CUTOFF,
        )
    expected = [
        (millis_to_datetime(at("10:00")), False),
        (millis_to_datetime(at("10:15")), True),
    ]
    assert collect_tuples(windows_df, "window_start", "has_incident") == expected
    (plan,) = plans
    assert not re.search(r"Left keys \[2\]: \[location_name#\d+, slot#", plan)


def test_large_scan_temporarily_increases_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    readings_df = Dataset(
        spark, write_tables(tmp_path, flow_readings=[reading()])
    ).read("flow_readings")
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    monkeypatch.setattr(
        sizes,
        "TASK_BYTES",
        (tmp_path / "flow_readings.parquet").stat().st_size // 5 + 1,
    )
    with sizes.limit_split_size(readings_df):
        assert spark.conf.get(config_key) == "10"
    assert spark.conf.get(config_key, None) is None


def test_predictions_have_no_future_data_leakage(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    as_of_ms = at("00:00", "2025-03-07")
    readings_df, sightings_df, points_df = map(
        dataset.read, ("flow_readings", "incident_sightings", "monitored_points")
    )
    past_readings_df = readings_df.where(F.col("ingested_at") < as_of_ms)
    train_sightings_df = sightings_df.where(F.col("ingested_at") < TRAIN_TEST_CUTOFF)
    perturbed_df = readings_df.withColumn(
        "congestion_ratio",
        F.expr(f"if(ingested_at < {as_of_ms}, 1, 0.5F) * congestion_ratio"),
    )

    def collect_predictions_before(df, end_ms, prediction_column):
        return collect_tuples(
            df.where(F.col("window_start") < millis_to_datetime(end_ms)),
            "location_name",
            "window_start",
            prediction_column,
        )

    forecasts = [
        collect_predictions_before(
            forecast_ratios(df, TRAIN_TEST_CUTOFF),
            as_of_ms + 3_600_000,
            "predicted_ratio",
        )
        for df in (readings_df, perturbed_df)
    ]
    detections = [
        collect_predictions_before(
            detect_incidents(*inputs, points_df, TRAIN_TEST_CUTOFF),
            as_of_ms,
            "incident_probability",
        )
        for inputs in (
            (readings_df, sightings_df),
            (past_readings_df, train_sightings_df),
        )
    ]
    for with_future_data, without_future_data in (forecasts, detections):
        assert len(without_future_data) > 30
        assert_same_rows(with_future_data, without_future_data)


def test_duration_prediction_uses_only_first_report(spark, awkward_dir):
    sightings_df = Dataset(spark, awkward_dir).read("incident_sightings")
    is_update = f"ingested_at >= {TRAIN_TEST_CUTOFF} AND ingested_at > min(ingested_at) OVER (PARTITION BY {IDENTITY_COLUMNS})"
    perturbed_df = sightings_df.withColumn(
        "delay_seconds", F.expr(f"if({is_update}, 7777, delay_seconds)")
    )
    assert_same_rows(
        *(
            collect_tuples(predict_durations(df, TRAIN_TEST_CUTOFF))
            for df in (sightings_df, perturbed_df)
        )
    )


def check_clusters(readings_df, groups):
    profiles = {
        row["location_name"]: np.array(row["profile"])
        for row in collect_dicts(build_daily_profiles(readings_df))
    }
    assignments = sorted(
        collect_dicts(cluster_profiles(readings_df)), key=lambda row: row["mean_ratio"]
    )
    profiles_by_cluster = defaultdict(list)
    for row in assignments:
        profiles_by_cluster[row["cluster_no"]].append(profiles[row["location_name"]])
    centroids = {
        cluster_no: np.mean(members, axis=0)
        for cluster_no, members in profiles_by_cluster.items()
    }
    assert len(centroids) == groups and set(centroids) <= {0, 1, 2, 3}

    nearest_centroid_matches = 0
    for row in assignments:
        profile = profiles[row["location_name"]]
        assert (row["mean_ratio"], row["worst_hour"]) == (
            pytest.approx(profile.mean()),
            profile.argmin(),
        )
        assert row["distance"] == pytest.approx(
            np.linalg.norm(profile - centroids[row["cluster_no"]]), abs=1e-9
        )
        nearest_centroid_matches += (
            row["distance"]
            <= min(
                np.linalg.norm(profile - centroid) for centroid in centroids.values()
            )
            + 1e-9
        )
    assert nearest_centroid_matches >= 0.95 * len(assignments)
    quartiles = np.array_split(
        np.array([profiles[row["location_name"]] for row in assignments]), 4
    )
    baseline_sse = sum(
        np.square(quartile - quartile.mean(axis=0)).sum()
        for quartile in quartiles
        if len(quartile)
    )
    assert sum(row["distance"] ** 2 for row in assignments) <= baseline_sse + 1e-9
    return {row["location_name"]: row["cluster_no"] for row in assignments}


def make_hourly_readings(location_name, congested_hours, congested_speed=15):
    return [
        reading(
            location_name,
            at(f"{hour:02}:30"),
            congested_speed if hour in congested_hours else 90,
        )
        for hour in range(24)
    ]


def test_clustering_quality_on_sample_network(spark, history_dir):
    check_clusters(Dataset(spark, history_dir).read("flow_readings"), groups=4)


def test_rare_profiles_form_separate_clusters_among_many_identical_profiles(table):
    readings = [
        row for n in range(40) for row in make_hourly_readings(f"quiet {n}", [])
    ]
    readings += make_hourly_readings("morning", [7, 8]) + make_hourly_readings(
        "evening", [17, 18]
    )
    readings += (
        make_hourly_readings("always", range(24)) + make_hourly_readings("part", [])[1:]
    )
    cluster_by_location = check_clusters(table("flow_readings", readings), groups=4)
    assert (
        len(
            {
                cluster_by_location[name]
                for name in ("quiet 0", "morning", "evening", "always")
            }
        )
        == 4
        and "part" not in cluster_by_location
    )


@pytest.mark.parametrize("locations", [0, 1, 3])
def test_clustering_handles_fewer_locations_than_clusters(table, locations):
    readings = [
        row for n in range(locations) for row in make_hourly_readings(f"point {n}", [n])
    ]
    check_clusters(table("flow_readings", readings), groups=locations)


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_approx_distinct_count_is_exact_at_low_cardinality(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact_count_sql = f"""
        SELECT town AS city, event_date, count(*) AS sightings,
        count(DISTINCT struct_pack({IDENTITY_COLUMNS})) AS approx_incidents
        FROM (SELECT *, coalesce(city, 'unknown') AS town FROM sightings LEFT JOIN monitored_boxes USING (bbox_name))
        GROUP BY town, ROLLUP (event_date)"""
    assert_matches_sql(
        approx_distinct_incidents(spark, folder),
        open_tables(folder),
        statement(SIGHTINGS, exact_count_sql),
    )


def test_approx_distinct_count_is_accurate_at_high_cardinality_and_ignores_duplicates(
    table,
):
    distinct_count = 150_000
    street_names = F.explode(
        F.sequence(F.lit(1), F.lit(distinct_count)).cast("array<string>")
    )
    unique_df = table("incident_sightings", [sighting()]).withColumn(
        "from_location", street_names
    )
    with_duplicates_df = unique_df.unionByName(
        unique_df.where("from_location LIKE '%7'")
    ).repartition(5)
    boxes_df = table("monitored_boxes", [])
    estimates = {
        n
        for df in (unique_df, with_duplicates_df)
        for (n,) in collect_tuples(
            estimate_distinct_incidents(df, boxes_df), "approx_incidents"
        )
    }
    assert list(estimates) == [pytest.approx(distinct_count, rel=0.03)]
