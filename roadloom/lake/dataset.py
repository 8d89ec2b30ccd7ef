"""Expose a lake as the input dataset for named queries, so every report and monitor can run on live data."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadloom.lake.compaction import read_compacted
from roadloom.lake.layout import (
    BRONZE_FLOW,
    BRONZE_INCIDENTS,
    DAY_PARTITIONS,
    Lake,
    LakeTable,
)
from roadloom.sources.dataset import Dataset

_BRONZE_TABLE_BY_INPUT = {
    "flow_readings": BRONZE_FLOW,
    "incident_sightings": BRONZE_INCIDENTS,
}


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates. Omitting a bound leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def select(self, bronze_df: DataFrame) -> DataFrame:
        """Filter records to this date range using partition pruning."""
        return bronze_df.filter(
            self._hold(F.make_date(*DAY_PARTITIONS), datetime.date)
        ).drop(*DAY_PARTITIONS)

    def hold_key(self, date_key_column: str) -> Column:
        """Return a predicate that checks whether a YYYYMMDD date key is in this range."""
        return self._hold(F.col(date_key_column), lambda bound: int(f"{bound:%Y%m%d}"))

    def hold_instant(self, timestamp_column: str) -> Column:
        """Return a predicate that checks whether a timestamp is in this range."""
        return self._hold(F.col(timestamp_column), F.lit)

    def _hold(
        self, column: Column, convert_bound: Callable[[datetime], object]
    ) -> Column:
        """Build the range filter, converting the bounds rather than the column to allow predicate pushdown."""
        predicate = F.lit(True)
        if self.first:
            predicate &= column >= convert_bound(
                datetime.combine(self.first, time.min, UTC)
            )
        if self.last:
            predicate &= column <= convert_bound(
                datetime.combine(self.last, time.max, UTC)
            )
        return predicate


def read_bronze_records(
    lake: Lake, table: LakeTable, date_range: DateRange = DateRange()
) -> DataFrame:
    """Read a feed's streamed and backfilled Bronze records within the date range."""
    return date_range.select(
        read_compacted(lake, table).unionByName(lake.read_history(table))
    )


@dataclass(frozen=True)
class LakeDataset(Dataset):
    """A dataset that loads readings and sightings from Bronze for a date range, and other tables from `folder`."""

    lake: Lake
    days: DateRange = DateRange()

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of the table."""
        if table not in _BRONZE_TABLE_BY_INPUT:
            return super().read(table)
        return read_bronze_records(self.lake, _BRONZE_TABLE_BY_INPUT[table], self.days)

    def stream(self, table: str) -> DataFrame:
        """Read the table as a stream, excluding backfilled records."""
        if table not in _BRONZE_TABLE_BY_INPUT:
            return super().stream(table)
        return self.days.select(self.lake.stream(_BRONZE_TABLE_BY_INPUT[table]))
