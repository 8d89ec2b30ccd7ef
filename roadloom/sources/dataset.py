"""Access to input tables, stored in a folder with one `NAME.parquet` file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadloom.schemas import INPUT_TABLES
from roadloom.sources.storage import stream_parquet


@dataclass(frozen=True)
class Dataset:
    """Reads input tables using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the table's Parquet path."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return self.spark.read.schema(INPUT_TABLES[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Read the table's existing and new files as a streaming DataFrame."""
        return stream_parquet(self.spark, self.path(table), INPUT_TABLES[table])


# Input to a named query: the path to a folder of input tables, or any `Dataset`.
Source = str | Dataset


def open_source(spark: SparkSession, source: Source) -> Dataset:
    """Resolve `source` to a `Dataset`."""
    return source if isinstance(source, Dataset) else Dataset(spark, source)
