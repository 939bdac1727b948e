"""Connected components of an edge list that fits in memory."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map edges (id_a, id_b) to (node, component) rows using union-find with pointer jumping."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.stack([edges["id_a"].to_numpy(), edges["id_b"].to_numpy()])
    nodes, endpoints = np.unique(endpoints.ravel(), return_inverse=True)
    a, b = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        a, b = parent[a], parent[b]
        unmerged = a != b
        a, b = a[unmerged], b[unmerged]
    yield from pa.table({"node": nodes, "component": nodes[parent]}).to_batches(65_536)
