import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from lanewatch.arrays import component_labels, expand_ranges

pairs = st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30)


def columns(rows):
    return np.array(rows, dtype=int).reshape(-1, 2).T


@given(pairs)
def test_ranges_expand_in_order(ranges):
    expected = [
        (i, j) for i, (low, high) in enumerate(ranges) for j in range(low, high)
    ]
    assert list(zip(*expand_ranges(*columns(ranges)))) == expected


@given(pairs)
def test_connected_components_are_labelled_by_min_node_id(edges):
    expected = list(range(20))
    for _ in range(20):
        for a, b in edges:
            expected[a] = expected[b] = min(expected[a], expected[b])
    assert component_labels(20, *columns(edges)).tolist() == expected
