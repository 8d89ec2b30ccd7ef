"""Incremental index of document frequency per line, stored as LSM-style sorted runs.

A run is a Parquet directory of (`hash`, `documents`), bucketed and sorted by hash, so a batch can be
sort-merge joined to it without shuffling the run. Each batch adds a run at level 0, and `fanout` runs of one
level are compacted into a run of the next, which keeps the run count logarithmic in the number of batches.
"""

import functools
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadloom.llm.frames import shuffle_partitions
from roadloom.sources.storage import Folder, empty_dataframe

_INDEX_SCHEMA = "hash BINARY, documents BIGINT"
_COMMIT_MARKER = "_committed"


class IndexSegment(NamedTuple):
    """Metadata for the run covering batches [`first`, `end`). All fields are encoded in its directory name."""

    first: int
    end: int
    buckets: int
    min_documents: int
    attempt: str

    @property
    def name(self) -> str:
        """The run's directory name."""
        return "-".join(["run", *map(str, self)])


class LineIndex:
    """A single-writer index in one directory. A line is frequent once it appears in `min_documents` documents."""

    def __init__(
        self, spark: SparkSession, path: str, min_documents: int = 10, fanout: int = 4
    ):
        if fanout < 2:
            raise ValueError("compaction needs a fanout of at least 2")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._fanout = fanout
        self._min_documents = min_documents
        if any(run.min_documents != min_documents for run in self.runs()):
            raise ValueError(
                f"{path} was built with another threshold, and stopped counting lines there"
            )

    def runs(self) -> list[IndexSegment]:
        """Return the active runs, oldest first. Other directories are superseded or uncommitted and can be deleted."""
        name_parts = (
            path.split("/")[0].split("-")[1:]
            for path in self._folder.glob(f"run-*/{_COMMIT_MARKER}")
        )
        committed = [
            IndexSegment(*map(int, parts[:-1]), parts[-1]) for parts in name_parts
        ]
        active = []
        for run in sorted(committed, key=lambda run: (run.first, -run.end)):
            if not active or run.first >= active[-1].end:
                active.append(run)
        return active

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Add a batch of `documents` counts per line `hash`. Batch ids start at 0, and replayed batches are skipped.

        Lines that are already frequent are no longer counted. The new run stores cumulative counts for the rest.
        """
        runs = self.runs()
        next_batch_id = runs[-1].end if runs else 0
        if batch_id > next_batch_id:
            raise ValueError(f"batch {next_batch_id} must come before batch {batch_id}")
        if batch_id == next_batch_id:
            buckets = runs[0].buckets if runs else shuffle_partitions(self._spark)
            updates = counts.repartition(buckets, "hash").withColumn("before", F.lit(0))
            for run in runs:
                stored = (
                    self._read(run)
                    .withColumnRenamed("documents", "stored")
                    .hint("merge")
                )
                updates = (
                    updates.join(
                        stored.filter(F.col("stored") >= self._min_documents),
                        "hash",
                        "left_anti",
                    )
                    .join(stored, "hash", "left")
                    .select(
                        "hash",
                        "documents",
                        F.greatest("before", "stored").alias("before"),
                    )
                )
            self._write(
                updates.selectExpr("hash", "before + documents AS documents"),
                batch_id,
                batch_id + 1,
                buckets,
            )
        self._compact()

    def frequent(self) -> DataFrame:
        """Return the `hash` of each frequent line. Hashes are unique because a line crosses the threshold only once."""
        return (
            self._union(self.runs())
            .filter(F.col("documents") >= self._min_documents)
            .select("hash")
        )

    def _compact(self) -> None:
        while len(latest := self.runs()[-self._fanout :]) == self._fanout:
            if len({run.end - run.first for run in latest}) > 1:
                return
            buckets = latest[0].buckets
            grouped = self._union(latest).repartition(buckets, "hash").groupBy("hash")
            self._write(
                grouped.agg(F.max("documents").alias("documents")),
                latest[0].first,
                latest[-1].end,
                buckets,
            )

    def _union(self, runs: list[IndexSegment]) -> DataFrame:
        empty_df = empty_dataframe(self._spark, StructType.fromDDL(_INDEX_SCHEMA))
        return functools.reduce(DataFrame.union, map(self._read, runs), empty_df)

    def _write(
        self, totals: DataFrame, first_batch: int, end_batch: int, buckets: int
    ) -> None:
        run = IndexSegment(
            first_batch, end_batch, buckets, self._min_documents, uuid.uuid4().hex
        )
        with self._passing_table() as table:
            writer = totals.write.bucketBy(buckets, "hash").sortBy("hash")
            writer.saveAsTable(table, "parquet", path=self._folder.uri(run.name))
        self._folder.write_new_text(f"{run.name}/{_COMMIT_MARKER}", "")

    def _read(self, run: IndexSegment) -> DataFrame:
        table_ddl = f"({_INDEX_SCHEMA}) USING parquet CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS"
        with self._passing_table() as table:
            self._spark.sql(
                f"CREATE TABLE {table} {table_ddl} LOCATION {{path}}",
                path=self._folder.uri(run.name),
            )
            return self._spark.table(table)

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only tracks bucketing metadata in its catalog. Dropping an external table does not delete its files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
