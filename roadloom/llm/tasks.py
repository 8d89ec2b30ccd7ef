"""Run Python over text columns on the executors, a bounded amount of text at a time."""

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

T = TypeVar("T")

# The text that is worked on at once. Its numpy arrays take some tens of times as much memory.
SLICE_BYTES = 2**19

_OUTPUT_BATCH_ROWS = 1000


class PerWorker(Generic[T]):
    """A value that each Python worker builds once from a broadcast recipe, and keeps from task to task."""

    def __init__(self, spark: SparkSession, build: Callable[[], T]):
        self._shelf = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(build)})

    def get(self) -> T:
        """This worker's value."""
        shelf = self._shelf.value
        if "value" not in shelf:
            shelf["value"] = pickle.loads(shelf["recipe"])()
        return shelf["value"]


def slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Cut a column into runs of whole texts, each of at most `SLICE_BYTES` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES)) + 1
    return [
        slice(start, end)
        for start, end in itertools.pairwise([0, *cuts.tolist(), len(texts)])
    ]


def make_text_udf(
    compute: Callable[..., Sequence | Mapping], result: pa.DataType
) -> Callable[..., Column]:
    """Make a column function of `compute`, which takes a slice of texts and the same slice of further columns.

    It returns a value for each text or, for a struct, a mapping from the fields to such values.
    """

    def as_array(values: Sequence | Mapping) -> pa.Array:
        if not isinstance(values, Mapping):
            return pa.array(values, result)
        return pa.StructArray.from_arrays(
            [pa.array(values[field.name], field.type) for field in result], type=result
        )

    def in_slices(*columns: pa.Array) -> pa.Array:
        parts = (
            [column[part] for column in columns] for part in slice_by_bytes(columns[0])
        )
        return pa.concat_arrays([as_array(compute(*part)) for part in parts])

    in_slices.__name__ = compute.__name__
    return F.arrow_udf(in_slices, from_arrow_type(result))


def map_text_groups(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    digest: Callable[[pa.Array], Iterable[T]],
    process: Callable[[Iterator[tuple[dict, T]]], Iterable[dict]],
    result: pa.Schema,
) -> DataFrame:
    """Stream each group of rows, in order, through `process`, which returns rows of the `result`.

    It gets each row's other columns and what `digest` made of its `text`. Texts are digested a slice
    at a time across groups, so small groups are cheap and large ones are never held as text.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, T]]:
        for batch in batches:
            for part in slice_by_bytes(batch["text"]):
                yield from zip(
                    batch[part].drop_columns("text").to_pylist(),
                    digest(batch["text"][part]),
                )

    def by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for _, group in itertools.groupby(
            digested(batches), lambda item: [item[0][name] for name in group_by]
        ):
            pending.extend(process(group))
            if len(pending) >= _OUTPUT_BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(pending, result)
                pending = []
        if pending:
            yield pa.RecordBatch.from_pylist(pending, result)

    gathered = rows.repartition(*group_by).sortWithinPartitions(*group_by, *order_by)
    return gathered.mapInArrow(by_group, from_arrow_schema(result))
