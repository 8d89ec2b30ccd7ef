"""Helpers for Hadoop-compatible file systems and scratch space shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Folder:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._fs.exists(self._at(name))

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry, including the file system scheme."""
        return self._fs.makeQualified(self._at(name)).toString()

    def is_file(self) -> bool:
        """Return whether the path is a single file rather than a folder."""
        return self._fs.isFile(self._at(""))

    def is_local(self) -> bool:
        """Return whether the path is on the local file system."""
        return self._fs.getScheme() == "file"

    def temporary_subfolder(self, label: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"roadloom-{label}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    @contextmanager
    def passing_subfolder(self, label: str) -> Iterator[str]:
        """Yield a `temporary_subfolder` and delete it on context exit, for jobs that run indefinitely."""
        path = self.temporary_subfolder(label)
        try:
            yield path
        finally:
            self._fs.delete(self._hadoop_path(path), True)
            self._fs.cancelDeleteOnExit(self._hadoop_path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._at(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def size(self) -> int:
        """Return the total bytes of all files at or below the path (which may be a glob), or 0 if there are none."""
        statuses = self._fs.globStatus(self._at("")) or []
        return sum(
            self._fs.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Atomically write a small text file. Raise `FileExistsError` if it already exists."""
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")


def _get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a session on a single machine may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="roadloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder on shared storage that is deleted when the application exits."""
    return Folder(spark, _get_checkpoint_root(spark)).temporary_subfolder(label)


def resolve_job_folder(spark: SparkSession, work_dir: str | None) -> str:
    """Return the folder for a job's outputs and checkpoints: `work_dir` if set, otherwise a new scratch folder."""
    return (
        str(work_dir).rstrip("/") if work_dir else create_scratch_folder(spark, "job")
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared scratch space and read them back. This truncates lineage and survives executor loss."""
    spark = rows.sparkSession
    path = create_scratch_folder(spark, label)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Unlike `materialize`, this preserves partitioning and row order within partitions."""
    _get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def computed_once(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `rows` for reuse across several actions and delete the files on context exit."""
    spark = rows.sparkSession
    with Folder(spark, _get_checkpoint_root(spark)).passing_subfolder(label) as path:
        rows.write.mode("append").parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)


def rebalance_for_write(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance `rows` by the output partition columns.

    Without this, every task would write a small file to every output partition. A rebalance, unlike a
    repartition, still splits a skewed partition across multiple tasks.
    """
    return rows.hint("rebalance", *partition_by)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that it can eliminate joins and unions with it."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*columns).filter("false")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet folder, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if Folder(spark, path).exists()
        else empty_dataframe(spark, schema)
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: int | bool
) -> DataFrame:
    """Stream a Parquet folder or a single Parquet file."""
    if Folder(spark, path).is_file():
        # The streaming file source accepts a folder or a glob pattern, but not a plain file path.
        parent, _, name = path.rpartition("/")
        path = f"{parent or '.'}/{{{name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def backlog_bytes(stream: DataFrame) -> int:
    """Return the total size in bytes of a stream's source paths. Sources without a path, such as Kafka, count as 0."""
    # Inspect the logical plan, because `inputFiles` only covers batch sources.
    leaves = stream._jdf.queryExecution().analyzed().collectLeaves()
    sources = [leaves.apply(index) for index in range(leaves.size())]
    paths = [
        leaf.dataSource().options().get("path")
        for leaf in sources
        if leaf.nodeName() == "StreamingRelation"
    ]
    return sum(
        Folder(stream.sparkSession, path.get()).size()
        for path in paths
        if path.isDefined()
    )
