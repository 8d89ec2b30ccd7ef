"""Stateful stream processing with table-backed state.

`applyInPandasWithState` would send all rows for a hot key through one Python task. Instead, each
micro-batch runs as a regular DataFrame job that can pre-aggregate and split a key across tasks.
Rows that may still change are carried over to the next batch in the result table itself.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadloom.schemas import build_schema
from roadloom.sources.versioned import LoadId, VersionedTable
from roadloom.streaming.runner import StreamConfig, for_each_batch

_SETTLED_PART, _PENDING_PART = 0, -1
_PENDING_PARTITION = f"part={_PENDING_PART}"


class Tracker(ABC):
    """Maintains a table of finalized rows, which are append-only, and pending rows, which each batch overwrites.

    Both are updated in one atomic commit that records the batch ID, so restarts and replays are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._table = VersionedTable(
            spark, path, build_schema(schema, part="bigint"), ["part"]
        )

    @abstractmethod
    def step(self, batch_df: DataFrame, pending_df: DataFrame) -> DataFrame:
        """Compute updated rows from a micro-batch and the pending rows, with `is_settled` marking those that are final."""

    @abstractmethod
    def report(self) -> DataFrame:
        """Return the current result."""

    def start(self, stream_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start a streaming query that updates the table."""
        return for_each_batch(stream_df, self.advance, config)

    def advance(self, batch_df: DataFrame, load_id: LoadId) -> None:
        """Process one micro-batch and commit the result."""
        updated_df = self.step(
            batch_df, self._table.read(_PENDING_PARTITION).drop("part")
        )
        output_df = updated_df.withColumn(
            "part", F.when(F.col("is_settled"), _SETTLED_PART).otherwise(_PENDING_PART)
        )
        self._table.append(output_df, load_id, dropping=[_PENDING_PARTITION])

    def rows(self) -> DataFrame:
        """Return all rows, both finalized and pending."""
        return self._table.read().drop("part")
