"""Versioned Parquet tables with atomic commits and idempotent loads.

Overwriting Parquet in place loses rows if the job fails midway, and retrying an append duplicates them.
Instead, Spark writes every change to a new subfolder, and a small commit file then lists the folders
that make up the table. Nothing is ever deleted; `unused_folders` lists what a retention job may remove.
A table supports one writer at a time: if two writes run concurrently, the second to commit fails.
"""

import itertools
import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadloom.sources.storage import Folder, rebalance_for_write, empty_dataframe

# Named values committed atomically with the data, such as the last surrogate key assigned.
HighWaterMarks = Mapping[str, int]

# Tiered compaction: appends start at level 0, and this many same-level folders in a partition merge into one at the next.
# A million appends thus leave fewer than a hundred folders, and no row is rewritten more than four times.
FOLDERS_PER_MERGE = 24


@dataclass(frozen=True)
class LoadId:
    """Idempotency key for a write, such as a micro-batch. Numbers must be non-decreasing for each writer."""

    writer: str
    number: int = 0

    def __str__(self) -> str:
        return f"{self.writer}#{self.number}"


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    folders: list[str] = field(default_factory=list)
    last_loads: dict[str, int] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    def holds(self, load_id: LoadId | None) -> bool:
        return (
            load_id is not None
            and self.last_loads.get(load_id.writer, -1) >= load_id.number
        )

    def folders_outside(self, partitions: Collection[str]) -> list[str]:
        suffixes = tuple(f"/{partition}" for partition in partitions)
        return [name for name in self.folders if not name.endswith(suffixes)]


class VersionedTable:
    """A table at `path`, stored as `write_id=<id>/<partition folders>/*.parquet` with a commit log in `_commits/`.

    Partitions are identified by folder name, for example `date_key=20250303`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = list(partition_by)
        self._root = Folder(spark, path)
        self._commits = Folder(spark, f"{self._root.path}/_commits")

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even if it is empty."""
        return self._latest().version > 0

    def create(self) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._commit(_Commit(), [])

    def has_load(self, load_id: LoadId) -> bool:
        """Return whether the given load has already been committed."""
        return self._latest().holds(load_id)

    def marks(self) -> HighWaterMarks:
        """Return the latest value of every high-water mark."""
        return self._latest().marks

    def read(self, partition: str | None = None) -> DataFrame:
        """Read the latest snapshot of the table or one partition. Later commits do not affect the returned DataFrame."""
        return self._read_folders(
            [
                name
                for name in self._latest().folders
                if partition in (None, _parse_partition(name))
            ]
        )

    def append(
        self,
        df: DataFrame,
        load_id: LoadId | None = None,
        *,
        marks: HighWaterMarks | None = None,
        dropping: Collection[str] = (),
    ) -> None:
        """Append rows and, in the same commit, drop existing partitions whose paths end with an entry in `dropping`."""
        before = self._latest()
        if not before.holds(load_id):
            folders = before.folders_outside(dropping) + self._write(df)
            self._commit(before, self._merge_full_levels(folders), load_id, marks)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, which may be derived from the table itself."""
        before = self._latest()
        self._commit(before, self._write(df))

    def replace_partitions(
        self,
        df: DataFrame,
        load_id: LoadId | None = None,
        *,
        marks: HighWaterMarks | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        `verify` receives the newly written data before the commit and can abort it by raising.
        """
        before = self._latest()
        if before.holds(load_id):
            return
        new_folders = self._write(df)
        if verify:
            verify(self._read_folders(new_folders))
        self._commit(
            before,
            before.folders_outside(set(map(_parse_partition, new_folders)))
            + new_folders,
            load_id,
            marks,
        )

    def compact(self) -> None:
        """Compact each partition that spans multiple folders into a single folder of large files."""
        before = self._latest()
        if fragmented_folders := _filter_by_min_folder_count(2, before.folders):
            self._commit(before, self._merge(before.folders, fragmented_folders))

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned folders. They are safe to delete once no running job reads or writes them."""
        active_folders = set(self._latest().folders)
        return [
            f"{self._root.path}/{name}"
            for name in self._leaves("write_id=*")
            if name not in active_folders
        ]

    def _leaves(self, write_folder: str) -> list[str]:
        return self._root.glob(
            "/".join([write_folder, *(f"{column}=*" for column in self.partition_by)])
        )

    def _merge_full_levels(self, folders: list[str]) -> list[str]:
        for level in itertools.count():
            to_merge = _filter_by_min_folder_count(
                FOLDERS_PER_MERGE,
                [f for f in folders if _parse_compaction_level(f) == level],
            )
            if not to_merge:
                return folders
            folders = self._merge(folders, to_merge)

    def _merge(self, folders: list[str], to_merge: list[str]) -> list[str]:
        df = rebalance_for_write(self._read_folders(to_merge), *self.partition_by)
        return sorted(set(folders) - set(to_merge)) + self._write(
            df, max(map(_parse_compaction_level, to_merge)) + 1
        )

    def _write(self, df: DataFrame, level: int = 0) -> list[str]:
        write_folder = f"write_id=w{uuid.uuid4().hex}-{level}"
        df.select(*self.schema.names).write.partitionBy(*self.partition_by).parquet(
            f"{self._root.path}/{write_folder}"
        )
        return self._leaves(write_folder)

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self._root.path)
        return reader.parquet(
            *(f"{self._root.path}/{name}" for name in folders)
        ).select(*self.schema.names)

    def _latest(self) -> _Commit:
        # Versions are contiguous, so exponential search finds the latest without listing the entire commit log.
        version, step = 0, 1
        while step:
            if self._commits.exists(f"{version + step}.json"):
                version, step = version + step, step * 2
            else:
                step //= 2
        return (
            _Commit(**json.loads(self._commits.read_text(f"{version}.json")))
            if version
            else _Commit()
        )

    def _commit(
        self,
        before: _Commit,
        folders: list[str],
        load_id: LoadId | None = None,
        marks: HighWaterMarks | None = None,
    ) -> None:
        last_loads = before.last_loads | (
            {load_id.writer: load_id.number} if load_id else {}
        )
        new_commit = _Commit(
            before.version + 1, folders, last_loads, before.marks | dict(marks or {})
        )
        self._commits.write_new_text(
            f"{new_commit.version}.json", json.dumps(asdict(new_commit))
        )


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = VersionedTable(df.sparkSession, path, df.schema, partition_by)
    table.replace(df)
    return table.read()


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _parse_compaction_level(folder: str) -> int:
    return int(folder.partition("/")[0].partition("-")[2] or 0)


def _filter_by_min_folder_count(min_count: int, folders: list[str]) -> list[str]:
    counts = Counter(map(_parse_partition, folders))
    return [name for name in folders if counts[_parse_partition(name)] >= min_count]
