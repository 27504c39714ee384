"""Connected components for graphs of any size and topology."""

import sys
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from stockloom.operators.joins import lookup
from stockloom.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_local_roots(
    a: np.ndarray, b: np.ndarray, priority: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the root of each node's component.

    The root is the node with the lowest `priority`, which is aligned with the concatenation of `a` and `b`. Without
    priorities, it is the smallest node.
    """
    nodes, first_index, node_indices = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    if priority is not None:
        order = np.argsort(priority[first_index], kind="stable")
        nodes = nodes[order]
        node_indices = np.argsort(order)[node_indices]
    parent, a, b = np.arange(len(nodes)), node_indices[: len(a)], node_indices[len(a) :]
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        a, b = parent[a], parent[b]
    return nodes, nodes[parent]


def find_component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Map each `node` with an edge (`a`, `b`) to another node to the `root` of its connected component.

    Edges are hash-partitioned, so a high-degree node spans many partitions, and each partition is contracted to its
    local roots. A node with several local roots links them in a smaller graph, which is solved recursively. Root
    priorities are rehashed at each level, so even a path graph shrinks by a constant factor.
    """
    edges = edges.select(
        least("a", "b").cast("long").alias("a"),
        greatest("a", "b").cast("long").alias("b"),
    )
    edges = materialize(edges.where("a <> b").distinct())
    n_parts = max(1, ceil(edges.count() / edges_per_task))
    priorities = {
        f"{endpoint}_lot": xxhash64(endpoint, lit(level)) for endpoint in "ab"
    }
    partitioned = edges.withColumns(
        priorities | {"part": pmod(xxhash64("a", "b", lit(level)), lit(n_parts))}
    )
    contracted = partitioned.groupBy("part").applyInArrow(
        _contract_edges, "node long, root long"
    )
    if n_parts == 1:
        return contracted

    parent = min_by("root", xxhash64("root", lit(level))).alias("parent")
    local_roots = materialize(
        contracted.groupBy("node").agg(parent, collect_set("root").alias("roots"))
    )
    root_edges = local_roots.select(
        col("parent").alias("a"), explode("roots").alias("b")
    )
    parent_roots = find_component_roots(
        root_edges, edges_per_task, level + 1
    ).withColumnRenamed("node", "parent")
    resolved = lookup(
        local_roots.select("node", "parent"), materialize(parent_roots), ["parent"]
    )
    return resolved.select("node", coalesce("root", "parent").alias("root"))


def _contract_edges(edges: pa.Table) -> pa.Table:
    a, b, a_priority, b_priority = (
        edges[name].to_numpy() for name in ("a", "b", "a_lot", "b_lot")
    )
    return pa.table(
        find_local_roots(a, b, np.concatenate([a_priority, b_priority])),
        names=["node", "root"],
    )
