"""Windowed aggregation of out-of-order readings that arrive in numbered deliveries, such as nightly file drops."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadloom.feeds.messages import FLOW
from roadloom.lake.bronze import land_records
from roadloom.lake.flow import finalized_windows
from roadloom.lake.layout import Lake, LakeTable
from roadloom.schemas import build_schema
from roadloom.streaming.runner import WATERMARK, count_dropped_late_rows, await_queries

log = logging.getLogger(__name__)

DELIVERED_SPEEDS = LakeTable(
    "delivered",
    "speeds",
    build_schema(
        location_name="string",
        window_start="timestamp",
        sample_count="bigint",
        avg_speed_kmh="double",
        emitted_after="int",
    ),
)


@dataclass(frozen=True)
class DeliveryWindows:
    """Aggregates speeds into 15-minute windows, each tagged with the delivery that finalized it.

    Late readings are included while their window is open. Emitted windows are never updated, so later readings
    for them are written only to Bronze. Open windows are checkpointed, so no job has to run between deliveries.
    """

    lake: Lake
    watermark: str = WATERMARK

    def take(self, readings: DataFrame, delivery_number: int) -> int:
        """Process new rows in the `readings` stream and return a lower bound on the number dropped as late."""
        windows = finalized_windows(readings, self.watermark).withColumn(
            "emitted_after", F.lit(delivery_number)
        )
        window_query = self.lake.start_appending(DELIVERED_SPEEDS, windows)
        await_queries(window_query, land_records(readings, FLOW, self.lake))
        dropped_count = count_dropped_late_rows(*window_query.recentProgress)
        if dropped_count:
            log.warning(
                "delivery %d: at least %d readings came too late and are only in Bronze",
                delivery_number,
                dropped_count,
            )
        return dropped_count

    def emitted(self) -> DataFrame:
        """Return the windows finalized so far."""
        return self.lake.read(DELIVERED_SPEEDS)
