"""A sort-merge range join of keys to the prefixes that they start with, in built-in functions only.

In byte order the keys with a given prefix form an interval, and two such intervals are nested or apart.
A sweep over the sorted keys and interval ends can therefore keep the open intervals on a stack.
"""

import base64
import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadloom.llm.frames import shuffle_partitions

_PUSH, _PROBE, _POP = 1, 0, -1

# No UTF-8 text holds this byte, so it sorts after every continuation of a prefix.
_UPPER_BOUND_BYTE = b"\xff"

_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 16
_BOUNDARY_BYTES = 512


def join_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Pair each (`key`, `probe`) row with every (`key`, `entry`) row whose text key starts its own.

    The result has `probe` and `entry`. The key space is cut into ranges with about equally many probes,
    and each range is swept on its own with the intervals that reach into it. Probes are read three
    times, so they should be stored, and their keys should be mostly distinct.
    """
    key = F.col("key").cast("binary")
    end = F.concat(key, F.lit(_UPPER_BOUND_BYTE))
    boundaries = _sample_range_boundaries(probes.select(key.alias("key")))
    ranges = F.sequence(_range_index(key, boundaries), _range_index(end, boundaries))
    ends = F.array(
        *(
            F.struct(at.alias("at"), F.lit(step).alias("step"))
            for at, step in ((key, _PUSH), (end, _POP))
        )
    )
    intervals = prefixes.withColumn("range", F.explode(ranges)).select(
        "range", F.inline(ends), "entry"
    )
    points = probes.select(
        _range_index(key, boundaries).alias("range"),
        key.alias("at"),
        F.lit(_PROBE).alias("step"),
        "probe",
    )

    def so_far(*partition: str) -> Window:
        return (
            Window.partitionBy(*partition)
            .orderBy("at", F.desc("step"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    # A push writes the stack's top level, and a probe reads all levels: each holds what was last pushed to it.
    step, height = F.col("step"), F.col("height")
    levels = F.sequence(F.when(step == _PUSH, height).otherwise(1), height)
    return (
        points.unionByName(intervals, allowMissingColumns=True)
        .withColumn("height", F.sum(step).over(so_far("range")))
        .filter((step != _POP) & (height > 0))
        .withColumn("level", F.explode(levels))
        .withColumn(
            "entry", F.last("entry", ignorenulls=True).over(so_far("range", "level"))
        )
        .filter(step == _PROBE)
        .select("probe", "entry")
    )


def _sample_range_boundaries(keys: DataFrame) -> list[bytes]:
    """Where to cut the key space. The sample's size follows the number of partitions, not of keys."""
    wanted = (
        shuffle_partitions(keys.sparkSession)
        * _RANGES_PER_PARTITION
        * _SAMPLES_PER_RANGE
    )
    sample = keys.sample(min(1.0, wanted / max(keys.count(), 1)), seed=0).select(
        F.substring("key", 1, _BOUNDARY_BYTES)
    )
    return sorted(bytes(key) for (key,) in sample.collect())[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _range_index(key: Column, boundaries: list[bytes]) -> Column:
    """How many boundaries are not after the key, by binary search."""
    table = F.from_json(
        F.lit(json.dumps([base64.b64encode(cut).decode() for cut in boundaries])),
        "array<binary>",
    )
    strides = F.lit([2**power for power in range(len(boundaries).bit_length(), -1, -1)])

    def advance(passed: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(table, passed + stride) <= key, passed + stride
        ).otherwise(passed)

    return F.aggregate(strides, F.lit(0), advance)
