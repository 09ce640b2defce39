"""Connected components for graphs with temporally local edges, such as links between track fragments."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.arrays import component_labels
from lanewatch.session import task_count
from lanewatch.storage import materialize

SPAN_FRAMES = 16_384
SPANS_PER_MERGE = 256


def _label_span(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    labels = component_labels(len(nodes), *np.split(node_indices, 2))
    span_keys = edges.drop_columns(["a", "b"]).take(np.zeros(len(nodes), dtype=int))
    return span_keys.append_column("node", [nodes]).append_column(
        "component", [nodes[labels]]
    )


def connected_components(
    edges: DataFrame, keys: Sequence[str], span: int = SPAN_FRAMES
) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, the smallest node ID in its connected component.

    ``edges`` contains the ``keys`` that identify the graph, the endpoints ``a`` and ``b``, and a time ``position``.
    Each span of positions is labelled independently. Only components that share a node across spans are merged
    recursively over longer spans, so a chain of any length needs only a few passes and no task loads a whole graph.
    """
    bucketed_edges = edges.select(
        *keys, (F.col("position") / span).cast("long").alias("position"), "a", "b"
    )
    label_schema = bucketed_edges.withColumnsRenamed(
        {"a": "node", "b": "component"}
    ).schema
    nodes = materialize(
        bucketed_edges.repartition(task_count(edges.sparkSession), *keys, "position")
        .groupBy(*keys, "position")
        .applyInArrow(_label_span, label_schema)
        .groupBy(*keys, "node")
        .agg(
            F.min("component").alias("component"),
            F.collect_set("component").alias("claims"),
            F.min("position").alias("position"),
        )
    )
    local_labels = nodes.select(*keys, "node", "component")
    cross_span_edges = nodes.filter(F.size("claims") > 1).select(
        *keys, "position", F.col("component").alias("a"), F.explode("claims").alias("b")
    )
    if cross_span_edges.isEmpty():
        return local_labels
    merged_labels = connected_components(cross_span_edges, keys, SPANS_PER_MERGE).toDF(
        *keys, "component", "merged"
    )
    return local_labels.join(merged_labels, [*keys, "component"], "left").select(
        *keys, "node", F.coalesce("merged", "component").alias("component")
    )
