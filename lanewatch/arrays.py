"""Indexing and serialization helpers shared by the NumPy and Arrow code that runs inside Spark tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def expand_ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``low[i] <= j < high[i]``, as two parallel arrays."""
    sizes = np.maximum(high - low, 0)
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) + np.repeat(
        low - (np.cumsum(sizes) - sizes), sizes
    )


def find_roots(parent: np.ndarray) -> np.ndarray:
    """Return each node's root by following ``parent`` pointers. A root points to itself."""
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    return parent


def component_labels(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component.

    The graph has nodes ``0 .. num_nodes - 1`` and undirected edges ``(src[i], dst[i])``.
    """
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        labels = find_roots(labels)
    return labels


def first_occurrence_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that selects the first occurrence of each value."""
    mask = np.zeros(len(values), dtype=bool)
    mask[np.unique(values, return_index=True)[1]] = True
    return mask


def serialize_rows(table: pa.Table) -> bytes:
    """Serialize a table to Arrow IPC bytes, which Spark can shuffle or store without per-row processing."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def deserialize_rows(payloads: Sequence[bytes]) -> pa.Table:
    """Deserialize one or more payloads from :func:`serialize_rows` into a single table."""
    return pa.concat_tables(
        pa.ipc.open_stream(payload).read_all() for payload in payloads
    )
