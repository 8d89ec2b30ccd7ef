"""Connected components of a large graph, using iterative contraction."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadloom.operators.union_find import label_edges
from roadloom.sources.storage import materialize

EDGES_PER_TASK = 1_000_000


def node_id(unique_long: Column) -> Column:
    """Hash unique longs into node ids, since a chain of ascending ids would contract one edge at a time.

    The hash is a permutation on a single long, so the ids stay unique.
    """
    return F.xxhash64(unique_long)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map every `node` in `edges` (`src`, `dst`, `region`) to its `component`, the smallest connected node id.

    Each task reduces its edges to one root per local component. If a node appears in several local
    components, their roots form the edges of a smaller graph, and the process repeats until no edges
    remain. `region` only affects performance: nearby edges should share a value, so that the first
    pass resolves nearly everything. Every pass is materialized to shared storage, and a task never
    holds much more than `edges_per_task` edges, even with skewed regions or high-degree nodes.
    """
    # Unlike a plain repartition, a rebalance splits a skewed region across several tasks.
    partitioned = edges.hint("rebalance", "region")
    node_window = Window.partitionBy("node").orderBy("root")
    labels_by_pass = []
    while True:
        # Sort so that a retried task splits its edges into the same chunks.
        sorted_edges = partitioned.select("src", "dst").sortWithinPartitions(
            "src", "dst"
        )
        labels = sorted_edges.mapInArrow(
            lambda batches: label_edges(batches, edges_per_task),
            "node bigint, root bigint",
        )
        rank_cols = {
            "component": F.first("root").over(node_window),
            "is_least": F.row_number().over(node_window) == 1,
        }
        labels = materialize(labels.withColumns(rank_cols), "components")
        labels_by_pass.append(labels.filter("is_least").select("node", "component"))
        root_edges = labels.filter(F.col("root") != F.col("component")).selectExpr(
            "root AS src", "component AS dst"
        )
        edge_count = root_edges.count()
        if not edge_count:
            break
        partitioned = root_edges.repartition(
            math.ceil(edge_count / edges_per_task), "src"
        )

    resolved = labels_by_pass.pop()
    for pass_labels in reversed(labels_by_pass):
        merged = resolved.selectExpr("node AS component", "component AS merged_into")
        resolved = pass_labels.join(merged, "component", "left").select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return resolved
