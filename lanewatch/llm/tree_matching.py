"""Align a page's DOM tree with a reference tree using simple tree matching (Yang, 1991).

Trees are matched as *shapes*: nested ``(label, children)`` tuples in which siblings of equal shape are deduplicated.
Ten paragraphs therefore have the same shape as three, and all of them map to the same node of the reference.

Unclosed tags can cause arbitrarily deep nesting, so this module avoids recursion.
"""

from collections.abc import Generator

import xxhash

from lanewatch.llm.dom import Node

Shape = tuple[str, tuple]
# The number of matched nodes, and a map from each matched child's index to (reference child index, nested pairs).
Matching = tuple[int, dict]


def serialize_shape(nodes: list[Node]) -> tuple[str, dict[Node, int]]:
    """Return a tree's serialized shape and each node's position in that shape, in document order.

    The string has one token per position, holding its label and child count.
    """
    shape_ids = {}
    node_shape_ids = {}
    tokens = {}
    sizes = {}
    offsets = {}
    for node in reversed(nodes):
        offset_by_shape, sizes[node] = {}, 1
        for child in node.children:
            offsets[child] = offset_by_shape.setdefault(
                node_shape_ids[child], sizes[node]
            )
            if offsets[child] == sizes[node]:
                sizes[node] += sizes[child]
        node_shape_ids[node] = shape_ids.setdefault(
            (node.label, *offset_by_shape), len(shape_ids)
        )
        tokens[node] = f"{node.label}/{len(offset_by_shape)}"
    positions = {nodes[0]: 0}
    for node in nodes[1:]:
        positions[node] = positions[node.parent] + offsets[node]
    return (
        " ".join(
            {position: tokens[node] for node, position in positions.items()}.values()
        ),
        positions,
    )


def _parse_shape(shape: str, cache: dict[tuple, Shape]) -> Shape:
    """Parse a serialized shape. Equal subtrees are interned, including across shapes that share ``cache``."""
    stack = []
    for token in reversed(shape.split()):
        label, _, count = token.partition("/")
        children = tuple(stack.pop() for _ in range(int(count)))
        stack.append(cache.setdefault((label, *map(id, children)), (label, children)))
    return stack[0]


def _match_children(
    tree: Shape, reference: Shape
) -> Generator[tuple[Shape, Shape], Matching, Matching]:
    """Match two trees with equal root labels. Yields pairs of children and expects each matching to be sent back."""
    if tree is reference:
        size, pairs = 1, {}
        for index, child in enumerate(tree[1]):
            child_size, child_pairs = yield child, child
            size, pairs[index] = size + child_size, (index, child_pairs)
        return size, pairs
    common_labels = {child[0] for child in tree[1]} & {
        child[0] for child in reference[1]
    }
    children, ref_children = (
        [item for item in enumerate(root[1]) if item[1][0] in common_labels]
        for root in (tree, reference)
    )
    # Each DP cell holds the best size for two prefixes of the children, and a backpointer to the last matched pair.
    row = [(0, None)] * (len(ref_children) + 1)
    for index, child in children:
        prev_row, row = row, row[:1]
        for (ref_index, ref_child), (prev_size, prev_pairs), cell_above in zip(
            ref_children, prev_row, prev_row[1:]
        ):
            best = cell_above if cell_above[0] >= row[-1][0] else row[-1]
            if child[0] == ref_child[0]:
                size, child_pairs = yield child, ref_child
                if prev_size + size > best[0]:
                    best = prev_size + size, (index, ref_index, child_pairs, prev_pairs)
            row.append(best)
    (size, backpointer), pairs = row[-1], {}
    while backpointer:
        index, ref_index, child_pairs, backpointer = backpointer
        pairs[index] = ref_index, child_pairs
    return size + 1, pairs


def match(tree: Shape, reference: Shape) -> Matching:
    """Return the maximum top-down, order-preserving matching of nodes with equal labels."""
    if tree[0] != reference[0]:
        return 0, {}
    stack = [_match_children(tree, reference)]
    result = None
    while stack:
        try:
            stack.append(_match_children(*stack[-1].send(result)))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def slots_of(shape: str, reference: str) -> list[int]:
    """Return a slot for each position in a shape: a hash of its path in the reference, stable across pages.

    An unmatched node's slot is derived from its parent and its label, so optional parts of a layout have slots too.
    """
    cache, slots = {}, []
    tree = _parse_shape(shape, cache)
    stack = [(tree, match(tree, _parse_shape(reference, cache))[1], 0)]
    while stack:
        (_, children), pairs, slot = stack.pop()
        slots.append(slot)
        for index, child in reversed(list(enumerate(children))):
            ref_index, child_pairs = pairs.get(index, (None, {}))
            stack.append(
                (
                    child,
                    child_pairs,
                    xxhash.xxh3_64_intdigest(f"{ref_index} {child[0]}".encode(), slot)
                    >> 1,
                )
            )
    return slots
