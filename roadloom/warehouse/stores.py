"""The `Warehouse` protocol and its Parquet implementation. See `warehouse.database` for the database backend."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadloom.operators.pieces import PIECE, repartition_by_size
from roadloom.sources.versioned import LoadId, VersionedTable
from roadloom.warehouse.constraints import conform_to_schema
from roadloom.warehouse.model import STAR_SCHEMA, Table

_LAST_SURROGATE_KEY = "last surrogate key"


class Warehouse(Protocol):
    """Star schema storage. Writes populate defaults and computed columns. Each table supports one writer at a time."""

    spark: SparkSession

    # True if the backend cannot store NaN or infinity.
    finite_only: bool

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""

    def read(self, table: Table) -> DataFrame:
        """Return the current contents of the table."""

    def insert(self, table: Table, df: DataFrame) -> None:
        """Insert rows into a dimension table."""

    def replace(self, table: Table, df: DataFrame) -> None:
        """Atomically overwrite a dimension table. `df` may be derived from the table's existing rows."""

    def last_key(self, table: Table) -> int:
        """Return the highest surrogate key allocated for a fact table, or 0 if none has been allocated."""

    def has_load(self, table: Table, load_id: LoadId) -> bool:
        """Return whether the load has already been committed to a fact table."""

    def append(
        self,
        table: Table,
        df: DataFrame,
        load_id: LoadId,
        key_range: range,
        overwrite_date_keys: Collection[int] = (),
    ) -> None:
        """Append facts with surrogate keys in `key_range` and record the load.

        Existing facts for `overwrite_date_keys` are deleted.
        """

    def undo_unfinished(self, table: Table) -> None:
        """Roll back the facts written by an interrupted load so that a retry does not conflict with them."""

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Atomically upsert complete fact rows, matching on primary key and `date_key`."""


def register_views(warehouse: Warehouse) -> None:
    """Register the current contents of each star schema table as a temporary view of the same name."""
    for table in STAR_SCHEMA:
        warehouse.read(table).createOrReplaceTempView(table.name)


@dataclass(frozen=True)
class ParquetWarehouse:
    """A `Warehouse` backed by versioned Parquet tables under `root`, with facts partitioned by `date_key`."""

    spark: SparkSession
    root: str

    finite_only = False

    def create(self, table: Table) -> None:
        self._stored(table).create()

    def read(self, table: Table) -> DataFrame:
        return self._stored(table).read()

    def insert(self, table: Table, df: DataFrame) -> None:
        self._stored(table).append(conform_to_schema(df, table))

    def replace(self, table: Table, df: DataFrame) -> None:
        self._stored(table).replace(conform_to_schema(df, table))

    def last_key(self, table: Table) -> int:
        return self._stored(table).marks().get(_LAST_SURROGATE_KEY, 0)

    def has_load(self, table: Table, load_id: LoadId) -> bool:
        return self._stored(table).has_load(load_id)

    def append(
        self,
        table: Table,
        df: DataFrame,
        load_id: LoadId,
        key_range: range,
        overwrite_date_keys: Collection[int] = (),
    ) -> None:
        partitions = [f"date_key={date_key}" for date_key in overwrite_date_keys]
        self._stored(table).append(
            conform_to_schema(df, table),
            load_id,
            marks={_LAST_SURROGATE_KEY: key_range.stop - 1},
            dropping=partitions,
        )

    def undo_unfinished(self, table: Table) -> None:
        """No-op: data from an interrupted load is never visible to readers."""

    def upsert(self, table: Table, df: DataFrame) -> None:
        date_keys = [
            date_key for (date_key,) in df.select("date_key").distinct().collect()
        ]
        existing_df = (
            self.read(table)
            .filter(F.col("date_key").isin(date_keys))
            .withColumn("_is_new", F.lit(False))
        )
        combined_df = existing_df.unionByName(
            conform_to_schema(df, table).withColumn("_is_new", F.lit(True))
        )
        # Co-locate existing and new facts in the write task so the date partitions are shuffled and sorted only once.
        repartitioned_df = repartition_by_size(
            combined_df, combined_df.groupBy("date_key").count(), table.key
        )
        has_new = F.max("_is_new").over(
            Window.partitionBy("date_key", PIECE, table.key)
        )
        self._stored(table).replace_partitions(
            repartitioned_df.withColumn("_has_new", has_new).filter(
                "_is_new = _has_new"
            )
        )

    def compact(self, table: Table) -> None:
        """Compact small files in date partitions written by multiple loads."""
        self._stored(table).compact()

    def unused_folders(self, table: Table) -> list[str]:
        """Return the directories superseded by compactions and restatements."""
        return self._stored(table).unused_folders()

    def _stored(self, table: Table) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.root}/{table.name}", table.schema, table.partition_by
        )
