"""Test versioned tables, merges, scratch space and compaction."""

import os
import tempfile
from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from roadloom.lake import compaction
from roadloom.schemas import build_schema
from roadloom.sources import versioned
from roadloom.sources.storage import Folder, materialize, create_scratch_folder
from roadloom.sources.versioned import LoadId, VersionedTable
from roadloom.warehouse.revisions import RevisableIncidentFacts
from tests.rows import at, point, reading, sighting, collect_tuples, version

SCHEMA = build_schema(day="int", value="string")
MONDAY = at("10:00", "2025-03-03")
TUESDAY = at("10:00", "2025-03-04")


@pytest.fixture
def stored(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), SCHEMA, ["day"])


def crash_before_commit(monkeypatch):
    monkeypatch.setattr(
        Folder, "write_new_text", MagicMock(side_effect=OSError("connection lost"))
    )


def test_append_is_idempotent_per_load_id(spark, stored):
    assert stored.read().isEmpty() and not stored.exists()
    for load_id in (
        LoadId("a", 0),
        LoadId("a", 1),
        LoadId("a", 1),
        LoadId("a", 0),
        LoadId("b", 0),
    ):
        stored.append(spark.createDataFrame([(1, str(load_id))], SCHEMA), load_id)
    assert collect_tuples(stored.read(), "value") == [("a#0",), ("a#1",), ("b#0",)]


def test_replace_partitions_preserves_other_partitions_and_earlier_snapshots(
    spark, stored
):
    stored.append(spark.createDataFrame([(1, "old"), (2, "old")], SCHEMA))
    snapshot_df = stored.read()
    stored.replace_partitions(spark.createDataFrame([(2, "new"), (3, "new")], SCHEMA))
    assert collect_tuples(stored.read()) == [(1, "old"), (2, "new"), (3, "new")]
    assert collect_tuples(snapshot_df) == [(1, "old"), (2, "old")]
    (superseded_dir,) = stored.unused_folders()
    assert superseded_dir.endswith("day=2") and os.path.isdir(superseded_dir)
    stored.replace(stored.read().filter("day = 3"))
    assert collect_tuples(stored.read()) == [(3, "new")]


def test_compact_rewrites_only_partitions_with_multiple_appends(spark, stored):
    for batch_id, rows in enumerate(
        [[(1, "a"), (2, "a")], [(2, "b")], [(2, "b"), (3, "c")]]
    ):
        stored.append(
            spark.createDataFrame(rows, SCHEMA),
            LoadId("stream", batch_id),
            marks={"last": batch_id},
        )
    rows_before = collect_tuples(stored.read())
    files_before = stored.read("day=1").inputFiles()
    stored.compact()
    assert collect_tuples(stored.read()) == rows_before
    assert (
        len(stored.read("day=2").inputFiles()) == 1
        and stored.read("day=1").inputFiles() == files_before
    )
    assert stored.has_load(LoadId("stream", 2)) and stored.marks() == {"last": 2}


def test_tiered_compaction_on_append_limits_folder_count(spark, stored, monkeypatch):
    monkeypatch.setattr(versioned, "FOLDERS_PER_MERGE", 3)
    stored.append(spark.sql("SELECT 2 AS day, 'quiet' AS value"))
    files_before = stored.read("day=2").inputFiles()
    folder_counts = []
    for batch_id in range(10):
        stored.append(
            spark.sql(f"SELECT 1 AS day, '{batch_id}' AS value"),
            LoadId("stream", batch_id),
        )
        folder_counts.append(
            len({Path(file).parent for file in stored.read("day=1").inputFiles()})
        )
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_tuples(stored.read("day=1"), "value") == [
        (str(batch_id),) for batch_id in range(10)
    ]
    assert stored.read("day=2").inputFiles() == files_before


def test_crash_during_compacting_append_causes_no_data_loss_or_duplicates(
    spark, stored, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLDERS_PER_MERGE", 2)
    first_df, second_df = (
        spark.sql(f"SELECT 1 AS day, '{value}' AS value") for value in "ab"
    )
    stored.append(first_df, LoadId("stream", 0))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        crash_before_commit(patch)
        stored.append(second_df, LoadId("stream", 1))
    assert collect_tuples(stored.read()) == [(1, "a")]
    stored.append(second_df, LoadId("stream", 1))
    assert collect_tuples(stored.read()) == [(1, "a"), (1, "b")]


def test_later_commit_fails_on_concurrent_write_conflict(spark, stored):
    def commit_concurrent_append(written):
        stored.append(spark.createDataFrame([(1, "rival")], SCHEMA))

    with pytest.raises(FileExistsError):
        stored.replace_partitions(
            spark.createDataFrame([(1, "slow")], SCHEMA),
            verify=commit_concurrent_append,
        )
    assert collect_tuples(stored.read()) == [(1, "rival")]


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_new_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.write_new_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_scratch_folder_is_created_under_checkpoint_dir(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: str(tmp_path)
    )
    assert Path(create_scratch_folder(spark, "work")).parent == tmp_path


def test_local_mode_falls_back_to_temp_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    local_spark = MagicMock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    local_spark.sparkContext.master = "local[2]"
    checkpoint_dir = Path(create_scratch_folder(local_spark, "work")).parent
    assert checkpoint_dir.parent == tmp_path
    local_spark.sparkContext.setCheckpointDir.assert_called_once_with(
        str(checkpoint_dir)
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_spark = MagicMock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_spark, "work")


def test_merge_upserts_older_sighting_using_null_safe_keys(spark, table, tmp_path):
    facts = RevisableIncidentFacts(spark, str(tmp_path))
    null_location = {"lat": None, "lon": None, "from_location": None}
    facts.merge(
        table("incident_sightings", [sighting(at("10:09"), **null_location)]),
        LoadId("batch", 1),
    )
    facts.merge(
        table("incident_sightings", [sighting(at("10:01"), **null_location)]),
        LoadId("batch", 2),
    )
    assert collect_tuples(
        facts.table.read(), "ingested_at", "first_load", "last_load"
    ) == [(at("10:01"), "batch#1", "batch#2")]


def test_materialize_preserves_column_names_with_special_characters(spark):
    column_names = ["meta.url", "back`tick", "with blank"]
    materialized_df = materialize(
        spark.range(1).select(*(F.lit(name).alias(name) for name in column_names)),
        "names",
    )
    assert materialized_df.columns == column_names == list(materialized_df.first())
