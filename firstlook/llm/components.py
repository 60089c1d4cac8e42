"""Connected components of a graph with integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firstlook.operators.reshape import aggregate
from firstlook.operators.skew import join_group_stats
from firstlook.storage.scratch import checkpoint_and_measure

LINKS_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component.

    Each row of ``edges`` connects a ``node`` to a smaller ``root``. Each iteration partitions the
    edges by node, contracts each partition into stars, then replaces every root with its own
    smallest root (pointer jumping), until nothing changes. Partitioning by the larger endpoint
    spreads a hub's edges across tasks to avoid skew.
    """
    edges, metrics = checkpoint_and_measure(edges.distinct(), n_links="count(*)")
    n_partitions = metrics["n_links"] // LINKS_PER_TASK + 1
    current_edges = edges.selectExpr("node", "root", "TRUE AS changed")
    while True:
        contracted = current_edges.repartition(n_partitions, "node").mapInArrow(
            _contract_edges, "node bigint, root bigint, changed boolean"
        )
        stars, metrics = checkpoint_and_measure(
            contracted, n_changed="count_if(changed)"
        )
        if not metrics["n_changed"]:
            return stars.select("node", "root")
        current_edges = _jump_pointers(stars)


def _jump_pointers(stars: DataFrame) -> DataFrame:
    parents = aggregate(stars, ["node"], "min(root) AS parent").toDF("root", "parent")
    return join_group_stats(stars, parents, ["root"], "left").selectExpr(
        "node", "coalesce(parent, root) AS root", "parent IS NOT NULL AS changed"
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (non_empty_batches := list(filter(len, batches))):
        return
    edges = pa.Table.from_batches(non_empty_batches)
    endpoints = np.stack([edges["node"].to_numpy(), edges["root"].to_numpy()])
    ids, indices = np.unique(endpoints, return_inverse=True)
    nodes, roots = indices.reshape(2, -1)
    labels = _union_find(len(ids), nodes, roots)
    changed = np.zeros(len(ids), bool)
    changed[roots] = True
    changed[nodes[edges["changed"].to_numpy() | (labels[nodes] != roots)]] = True
    leaves = np.flatnonzero(labels != np.arange(len(ids)))
    yield pa.record_batch(
        {"node": ids[leaves], "root": ids[labels[leaves]], "changed": changed[leaves]}
    )


def _union_find(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find: attach each edge's larger root to the smaller, compress paths."""
    labels = np.arange(size)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != (grandparents := labels[labels])).any():
            labels = grandparents
        left, right = labels[left], labels[right]
    return labels
