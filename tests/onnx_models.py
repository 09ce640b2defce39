"""Minimal synthetic models for tests, serialized directly in the ONNX protobuf format."""

from pathlib import Path

import numpy as np

_FLOAT, _INT64, _INTS = 1, 7, 7


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + _encode_varint(number >> 7)
    )


def _encode_field(field_number: int, *values: int | str | bytes) -> bytes:
    def encode_value(value) -> bytes:
        if isinstance(value, int):
            return _encode_varint(field_number << 3) + _encode_varint(value)
        data = value.encode() if isinstance(value, str) else value
        return _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data

    return b"".join(map(encode_value, values))


def _encode_node(
    op_type: str, inputs: list[str], output: str, **attributes: list[int]
) -> bytes:
    encoded_attrs = [
        _encode_field(1, name) + _encode_field(8, *values) + _encode_field(20, _INTS)
        for name, values in attributes.items()
    ]
    return (
        _encode_field(1, *inputs)
        + _encode_field(2, output)
        + _encode_field(4, op_type)
        + _encode_field(5, *encoded_attrs)
    )


def _encode_tensor(name: str, array: np.ndarray) -> bytes:
    data_type, array = (
        (_INT64, array)
        if array.dtype == np.int64
        else (_FLOAT, array.astype(np.float32))
    )
    return (
        _encode_field(1, *array.shape)
        + _encode_field(2, data_type)
        + _encode_field(8, name)
        + _encode_field(9, array.tobytes())
    )


def _encode_value_info(name: str, shape: list[int | str]) -> bytes:
    dims = _encode_field(
        1, *(_encode_field(1 if isinstance(dim, int) else 2, dim) for dim in shape)
    )
    return _encode_field(1, name) + _encode_field(
        2,
        _encode_field(
            1, _encode_field(1, _FLOAT) + (_encode_field(2, dims) if shape else b"")
        ),
    )


def _write(
    path: Path,
    input_shape: list[int | str],
    nodes: list[bytes],
    **initializers: np.ndarray
) -> str:
    graph = (
        _encode_field(1, *nodes)
        + _encode_field(2, "tiny")
        + _encode_field(5, *(_encode_tensor(*item) for item in initializers.items()))
    )
    graph += _encode_field(
        11, _encode_value_info("pictures", input_shape)
    ) + _encode_field(12, _encode_value_info("result", []))
    path.write_bytes(
        _encode_field(1, 8)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, 13))
    )
    return str(path)


def write_grid_detector(path: Path) -> str:
    """Write a model that detects each 8x8 cell of a 32x32 image as a car, using mean brightness as the confidence.

    Each cell also gets a lower-confidence duplicate, offset by half a pixel, for non-maximum suppression to remove.
    """
    cells = np.array(
        [
            [8 * column + 4, 8 * row + 4, 8, 8, 0, 0, 0]
            for row in range(4)
            for column in range(4)
        ],
        float,
    )
    boxes = np.stack([cells, cells + [0.5, 0, 0, 0, 0, 0, 0]]).transpose(2, 0, 1)
    scores = np.zeros((7, 2, 1))
    scores[6, :, 0] = 1, 0.9
    nodes = [
        _encode_node(
            "AveragePool", ["pictures"], "cells", kernel_shape=[8, 8], strides=[8, 8]
        ),
        _encode_node("ReduceMean", ["cells"], "grey", axes=[1]),
        _encode_node("Reshape", ["grey", "in_a_row"], "brightness"),
        _encode_node("Mul", ["brightness", "scores"], "scored"),
        _encode_node("Add", ["scored", "boxes"], "proposals"),
        _encode_node("Reshape", ["proposals", "by_candidate"], "result"),
    ]
    shapes = {
        "in_a_row": np.array([-1, 1, 1, 16]),
        "by_candidate": np.array([-1, 7, 32]),
    }
    return _write(
        path, ["batch", 3, 32, 32], nodes, boxes=boxes, scores=scores, **shapes
    )


def write_quadrant_embedder(path: Path) -> str:
    """Write a model that embeds a crop as the mean brightness of each quadrant, with a fixed batch size of 1."""
    return _write(
        path,
        [1, 1, 8, 8],
        [
            _encode_node(
                "AveragePool",
                ["pictures"],
                "result",
                kernel_shape=[4, 4],
                strides=[4, 4],
            )
        ],
    )
