"""Bronze and Silver jobs. Each builds a lake in `work_dir`; streaming jobs resume from it when rerun."""

from pyspark.sql import DataFrame, SparkSession

from roadloom.feeds.messages import FLOW, INCIDENTS, Feed
from roadloom.lake.cities import windows_with_city, with_city
from roadloom.lake.flow import enrich_readings
from roadloom.lake.sliding import sliding_windows
from roadloom.schemas import FLOW_READING
from roadloom.sources.dataset import Dataset, Source, open_source
from roadloom.sources.storage import resolve_job_folder
from roadloom.streaming.runner import await_queries


def enrich_flow_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich every reading with event time, position, city, road class, delay and congestion metrics."""
    dataset = open_source(spark, source)
    enriched_df = enrich_readings(
        with_city(dataset.read("flow_readings"), dataset.read("monitored_points"))
    )
    leading_columns = [*FLOW_READING.names, "event_time", "lat", "lon", "city"]
    return enriched_df.select(
        *leading_columns,
        *(name for name in enriched_df.columns if name not in leading_columns)
    )
