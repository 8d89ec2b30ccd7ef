"""Union-find over the edges of a single partition: the local step of connected components."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with each task, so the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_edges(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Convert (`src`, `dst`) batches to (`node`, `root`) batches, buffering about `max_edges` edges at a time."""
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += batch.num_rows
        if edge_count >= max_edges:
            yield _find_component_roots(pa.Table.from_batches(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _find_component_roots(pa.Table.from_batches(buffer))


def _find_component_roots(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()]),
        return_inverse=True,
    )
    left, right = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while left.size:
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
