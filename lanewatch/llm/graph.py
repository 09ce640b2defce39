"""Compute connected components over a graph of linked documents."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.arrays import component_labels
from lanewatch.storage import intermediates, materialize

EDGES_PER_TASK = 1_000_000


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Convert edges to star form, linking each node directly to the smallest node in its component."""
    endpoints = np.concatenate(
        [batch[column_idx].to_numpy() for column_idx in (0, 1) for batch in batches]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[component_labels(len(nodes), *np.split(node_indices, 2))]
    return pa.record_batch({"node": nodes, "component": roots}).filter(nodes != roots)


def _contract_edges(
    edges: DataFrame, edge_count: int, edges_per_task: int
) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _to_star_edges(buffer)
                buffer = []
        if buffer:
            yield _to_star_edges(buffer)

    return edges.coalesce(math.ceil(edge_count / edges_per_task)).mapInArrow(
        contract_partition, "node long, component long"
    )


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, leaving nodes without a parent unchanged."""
    joined_df = df.join(parents.toDF(column, "parent"), column, "left")
    return joined_df.withColumn(column, F.coalesce("parent", column)).select(df.columns)


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each node in a forest to its root by pointer jumping, which halves path lengths on each pass."""
    parents = materialize(parents)
    while parents.join(
        parents.select(F.col("component").alias("node")).distinct(), "node", "left_semi"
    ).count():
        parents = materialize(_replace_with_parents(parents, "component", parents))
    return parents


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute connected components from a two-column edge list.

    Returns each ``node`` with the smallest id in its component as ``component``. The smallest node itself is omitted.

    Each iteration first contracts edges locally within each task, then merges every node with its smallest neighbour.
    Only edges between different trees carry over to the next iteration. The number of trees at least halves every two
    iterations, and once the remaining edges fit in a single task, local contraction alone resolves them.
    """
    with intermediates() as keep_result:
        edges = materialize(edges.toDF("node", "component"))
        labels = edges.limit(0)
        while edge_count := edges.count():
            star_edges = _contract_edges(edges, edge_count, edges_per_task)
            if edge_count <= edges_per_task:
                return keep_result(
                    _replace_with_parents(labels, "component", star_edges).union(
                        star_edges
                    )
                )
            star_edges = materialize(star_edges)
            roots = _resolve_roots(
                star_edges.groupBy("node").agg(F.min("component").alias("component"))
            )
            root_edges = _replace_with_parents(
                _replace_with_parents(star_edges, "node", roots), "component", roots
            )
            edges = materialize(root_edges.filter(F.col("node") != F.col("component")))
            labels = _replace_with_parents(labels, "component", roots).union(roots)
        return keep_result(labels)
