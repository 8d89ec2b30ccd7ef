"""Recompute Silver and Gold from Bronze to pick up late-arriving readings and corrected dimensions."""

from pyspark.sql import DataFrame

from roadloom.functions.times import slot_from_millis, slot_start
from roadloom.lake.compaction import read_compacted
from roadloom.lake.dataset import DateRange, read_bronze_records
from roadloom.lake.flow import final_watermark, flow_windows
from roadloom.lake.incidents import with_incident_measures
from roadloom.lake.layout import BRONZE_FLOW, BRONZE_INCIDENTS, Lake
from roadloom.lake.silver import rebuild_silver_flow, rebuild_silver_incidents
from roadloom.plans.medallion import MedallionJob
from roadloom.warehouse.facts import new_restatement


def rebuild_silver(lake: Lake, points: DataFrame, boxes: DataFrame) -> None:
    """Rebuild the Silver history from all Bronze data."""
    rebuild_silver_flow(read_bronze_records(lake, BRONZE_FLOW), points, lake)
    rebuild_silver_incidents(read_bronze_records(lake, BRONZE_INCIDENTS), boxes, lake)


def restate_gold(job: MedallionJob, date_range: DateRange) -> None:
    """Overwrite the facts in `date_range` with values recomputed from Bronze.

    Fact tables support a single writer, so run this between runs of the streaming job. The job first catches
    up with Bronze and its open windows are excluded from the restatement, so it never reloads a restated row.
    """
    job.catch_up()
    lake = job.lake
    loader = job.loader
    watermark = job.watermark
    streamed = read_compacted(lake, BRONZE_FLOW)
    is_closed = slot_start(slot_from_millis() + 1) <= final_watermark(
        DateRange(date_range.first).select(streamed), watermark
    )
    readings = date_range.select(
        streamed.filter(is_closed).unionByName(lake.read_history(BRONZE_FLOW))
    )
    sightings = read_bronze_records(lake, BRONZE_INCIDENTS, date_range)
    restatement = new_restatement()
    loader.load_flow(flow_windows(readings), restatement, restate=True)
    loader.load_incidents(with_incident_measures(sightings), restatement, restate=True)
