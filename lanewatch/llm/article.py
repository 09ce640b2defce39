"""Article extraction for a single page, using its markup and block statistics from its host's wrapper (template)."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple

from lanewatch.llm.dom import (
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    BoilerplateConfidence,
    Node,
)

# An element is considered to contain most of the text when its share exceeds this ratio.
MIN_ARTICLE_WEIGHT_RATIO = 0.6
# Text with a heading outside an element is a competing article candidate at this fraction of the text inside, or more.
SIBLING_WEIGHT_RATIO = 0.1
MENU_LINK_DENSITY = 0.8
# Minimum page count to classify text inside an <article> as template text. Fewer pages may share a line by chance.
MIN_PAGES_TO_OVERRIDE_ARTICLE = 4
# A slot holds rotating content, such as ads, if its variety is below this fraction of the main slot's.
MAX_ROTATING_DISTINCT_RATIO = 0.25
# Text up to this length with no heading, such as a date or a counter, is not treated as an article.
MAX_STAMP_CHARS = 100

# Headings of comment sections and related-article lists, in English, German, French and Spanish.
_APPENDIX_HEADING = re.compile(
    r"[\W\d]*(comments?|\d replies|\d responses|leave a (comment|reply)|related (articles|posts|stories)"
    r"|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
_CELLS = frozenset({"td", "th"})


class BlockStats(NamedTuple):
    """Statistics for a block's template slot, and whether the block's text is constant in that slot."""

    place: int
    pages: int
    variety: float
    mass: float
    is_constant: bool


def _subtree_sums(
    nodes: list[Node], node_values: Iterable[tuple[Node, float]]
) -> dict[Node, float]:
    """Sum ``node_values`` over each node's subtree."""
    totals = defaultdict(float)
    for node, value in node_values:
        totals[node] += value
    for node in reversed(nodes):
        totals[node.parent] += totals[node]
    return totals


def _find_outermost_ancestors(
    nodes: list[Node], predicate: Callable[[Node], bool]
) -> dict[Node, Node | None]:
    """Map each node to its outermost ancestor (including itself) that satisfies ``predicate``, or to None."""
    ancestors = {None: None}
    for node in nodes:
        ancestors[node] = ancestors[node.parent] or (node if predicate(node) else None)
    return ancestors


def _exclude_boilerplate_blocks(
    nodes: list[Node], blocks: list[Block], is_boilerplate: Callable[[Node], bool]
) -> list[Block]:
    """Drop blocks inside boilerplate elements, except for headings in an article header."""
    ancestors = _find_outermost_ancestors(
        nodes, lambda node: node.parent is not None and is_boilerplate(node)
    )

    def is_article_title(block: Block, ancestor: Node) -> bool:
        in_article = ancestor.parent.tag in ("article", "main") or re.search(
            "article|entry|post", ancestor.label
        )
        return (
            block.node.tag in HEADING_TAGS
            and "header" in ancestor.label
            and bool(in_article)
        )

    return [
        block
        for block in blocks
        if not (ancestor := ancestors[block.node]) or is_article_title(block, ancestor)
    ]


def _count_prose_and_titles(
    nodes: list[Node], blocks: list[Block]
) -> tuple[dict[Node, float], dict[Node, float]]:
    prose = _subtree_sums(
        nodes,
        ((block.node, block.prose_chars) for block in blocks if block.node.tag != "h1"),
    )
    return prose, _subtree_sums(
        nodes, ((block.node, 1) for block in blocks if block.node.tag == "h1")
    )


def _drop_definite_boilerplate(nodes: list[Node], blocks: list[Block]) -> list[Block]:
    """Drop boilerplate identified by tag, name or heading, unless it is an unclosed element wrapping the whole page."""
    (prose, titles), first_blocks = _count_prose_and_titles(nodes, blocks), {}
    for block in blocks:
        node = block.node
        while node and first_blocks.setdefault(node, block) is block:
            node = node.parent

    def is_boilerplate(node: Node) -> bool:
        if titles[node]:
            return (
                node.mark == BoilerplateConfidence.CERTAIN
                and prose[node] <= MIN_ARTICLE_WEIGHT_RATIO * prose[nodes[0]]
            )
        first = first_blocks.get(node)
        is_appendix = (
            first
            and first.node.tag in HEADING_TAGS
            and _APPENDIX_HEADING.fullmatch(first.text)
        )
        return node.mark == BoilerplateConfidence.CERTAIN or bool(is_appendix)

    return _exclude_boilerplate_blocks(nodes, blocks, is_boilerplate)


def select_content_blocks(nodes: list[Node], blocks: list[Block]) -> list[Block]:
    """Return the candidate article blocks, dropping those that the page's markup identifies as boilerplate.

    Some sites wrap the article in a form, or in an element named after the adjacent sidebar. Such an element is kept
    if it contains most of the prose and either includes the title or has no competing article candidate outside it.
    """
    blocks = _drop_definite_boilerplate(nodes, blocks)
    unflagged = _exclude_boilerplate_blocks(
        nodes, blocks, lambda node: node.mark == BoilerplateConfidence.LIKELY
    )
    if len(unflagged) == len(blocks):
        return blocks
    (prose, titles), articles = _count_prose_and_titles(
        nodes, blocks
    ), _find_outermost_ancestors(nodes, lambda node: node.tag == "article")
    has_heading = any(block.node.tag in HEADING_TAGS for block in unflagged)
    has_article_tag = any(articles[block.node] for block in unflagged)
    competing_chars = has_heading * sum(
        block.prose_chars for block in unflagged if block.node.tag not in HEADING_TAGS
    )

    def wraps_article(node: Node) -> bool:
        has_other_candidate = (
            has_article_tag or competing_chars >= SIBLING_WEIGHT_RATIO * prose[node]
        )
        return prose[node] > MIN_ARTICLE_WEIGHT_RATIO * prose[nodes[0]] and (
            titles[node] > 0 or not has_other_candidate
        )

    return _exclude_boilerplate_blocks(
        nodes,
        blocks,
        lambda node: node.mark == BoilerplateConfidence.LIKELY
        and not wraps_article(node),
    )


def _find_article_node(
    nodes: list[Node], weights: dict[Node, float], blocks: list[Block]
) -> Node:
    """Find the element containing the article, preferring an ``<article>`` with a title or enough weight.

    Otherwise, descend from ``<main>`` or the root while one child has most of the weight and none of its siblings
    contains part of the article.
    """
    totals = _subtree_sums(nodes, weights.items())
    text_counts = _subtree_sums(nodes, {block.node: 1 for block in blocks}.items())
    titles = _subtree_sums(
        nodes,
        ((node, 1) for node, weight in weights.items() if weight and node.tag == "h1"),
    )
    if articles := [
        node for node in nodes if node.tag == "article" and text_counts[node]
    ]:
        best = max(articles, key=lambda node: (titles[node] > 0, totals[node]))
        if (
            titles[best]
            or totals[best] >= (1 - MIN_ARTICLE_WEIGHT_RATIO) * totals[nodes[0]]
        ):
            return best

    def is_same_article(sibling: Node, heaviest: Node) -> bool:
        can_repeat = (
            not heaviest.children
            if heaviest.label == "div"
            else heaviest.label not in ("tr", "td")
        )
        return (
            sibling.tag in PROSE_TAGS
            or titles[sibling] > titles[heaviest]
            or (can_repeat and sibling.label == heaviest.label)
        )

    node = next(
        (node for node in nodes if node.tag == "main" and totals[node]), nodes[0]
    )
    while node.children:
        heaviest, *siblings = sorted(
            node.children, key=totals.__getitem__, reverse=True
        )
        if (
            heaviest.tag in PROSE_TAGS
            or text_counts[heaviest] == titles[heaviest]
            or totals[heaviest] <= MIN_ARTICLE_WEIGHT_RATIO * totals[node]
            or any(
                totals[sibling] and is_same_article(sibling, heaviest)
                for sibling in siblings
            )
        ):
            break
        node = heaviest
    return node


def _drop_menus(nodes: list[Node], blocks: list[Block]) -> list[Block]:
    """Drop link-only elements and lists, except for list items that cite other sites or follow introductory text."""
    non_link_counts = _subtree_sums(
        nodes,
        ((block.node, 1) for block in blocks if block.link_share < MENU_LINK_DENSITY),
    )
    content_blocks, follows_intro = [], False
    for block in blocks:
        node = block.node
        is_list_item = block.node.tag == "li"
        if (
            node.tag in PROSE_TAGS | _CELLS
            or non_link_counts[node.parent if is_list_item else node]
        ):
            content_blocks.append(block)
            follows_intro = block.text.endswith(":") or (
                node.tag in HEADING_TAGS and len(content_blocks) > 1
            )
        elif is_list_item and (follows_intro or block.cites):
            content_blocks.append(block)
    return content_blocks


def _filter_article_blocks(
    nodes: list[Node], blocks: list[Block], block_stats: dict[Block, BlockStats]
) -> list[Block]:
    blocks_per_slot = Counter(stats.place for stats in block_stats.values())
    weights = Counter()
    for block in blocks:
        if (stats := block_stats.get(block)) is None:
            weights[block.node] += block.prose_chars
        elif not stats.is_constant:
            weights[block.node] += stats.mass / blocks_per_slot[stats.place]
    article = _find_article_node(nodes, weights, blocks)
    totals = _subtree_sums(nodes, weights.items())
    main_slot = max(block_stats.values(), key=lambda stats: stats.mass, default=None)
    in_article = _find_outermost_ancestors(nodes, lambda node: node is article)
    possible_boilerplate = _find_outermost_ancestors(
        nodes,
        lambda node: node.mark == BoilerplateConfidence.POSSIBLE
        and totals[node] < totals[article],
    )

    def is_content(block: Block) -> bool:
        if (stats := block_stats.get(block)) is None:
            return not possible_boilerplate[block.node]
        is_rotating = (
            stats.variety < MAX_ROTATING_DISTINCT_RATIO * main_slot.variety
            and block.node.tag not in HEADING_TAGS | _CELLS
        )
        trust_markup = (
            article.tag == "article"
            and stats.pages < MIN_PAGES_TO_OVERRIDE_ARTICLE
            and not possible_boilerplate[block.node]
        )
        return trust_markup or not (stats.is_constant or is_rotating)

    return list(
        filter(
            is_content,
            _drop_menus(nodes, [block for block in blocks if in_article[block.node]]),
        )
    )


def select_article_blocks(
    nodes: list[Node], blocks: list[Block], block_stats: dict[Block, BlockStats]
) -> list[Block]:
    """Select a page's article blocks from the output of :func:`select_content_blocks`.

    The article is the smallest element containing most of the variable text, excluding constant and rotating content.
    An element whose name marks it as only ``POSSIBLE`` boilerplate is kept if its text varies across pages.

    Template removal never drops an entire article. If only a short fragment such as a timestamp would remain, the
    host's pages are near-duplicates that differ only in that fragment, so selection falls back to the page's markup.
    """
    selected = _filter_article_blocks(nodes, blocks, block_stats)
    is_too_short = sum(len(block.text) for block in selected) <= MAX_STAMP_CHARS
    if (
        block_stats
        and is_too_short
        and not any(block.node.tag in HEADING_TAGS for block in selected)
    ):
        return _filter_article_blocks(nodes, blocks, {})
    return selected
