"""End-to-end jobs. Each writes its layers to `work_dir` and returns their control totals."""

from contextlib import nullcontext
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadloom.feeds.messages import FEEDS
from roadloom.functions.times import date_from_timestamp
from roadloom.lake.flow import closed_windows
from roadloom.plans.backfill import Backfill
from roadloom.session import run_concurrently
from roadloom.sources.brokers import FolderBroker, KafkaBroker, kafka_options
from roadloom.sources.dataset import Source, open_source
from roadloom.sources.storage import resolve_job_folder, materialize
from roadloom.warehouse.database import DatabaseWarehouse
from roadloom.warehouse.model import FACT_FLOW, FACT_INCIDENTS
from roadloom.warehouse.stores import Warehouse


def _read_stored_facts(warehouse: Warehouse) -> DataFrame:
    flow, incidents = (
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS fact_table",
            "date_key",
            "location_sk",
            f"{amount} AS amount",
            f"{closed} AS is_closed",
        )
        for table, amount, closed in (
            (FACT_FLOW, "sample_count", "road_closed_flag"),
            (FACT_INCIDENTS, "delay_seconds", "is_road_closure"),
        )
    )
    return flow.unionByName(incidents)
