"""Parse possibly malformed HTML into a tree of block elements and their text.

Inline markup is flattened because it varies between articles and carries no information about page layout.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from enum import IntEnum
from itertools import compress

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("p pre blockquote ul ol dl figure".split())
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form header hgroup "
    "legend li main menu nav section summary table tbody td tfoot th thead tr".split()
)
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_NON_PROSE_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alertdialog banner complementary contentinfo dialog menu navigation toolbar".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adv advert adverts advertisement advertising sponsor sponsored".split()
)
_ADVERT_AND_COMMENT_WORDS = _ADVERT_WORDS | frozenset(
    "comment commentlist comments disqus replies respond".split()
)
_LAYOUT_WORDS = frozenset(
    "breadcrumb breadcrumbs consent footer header masthead modal nav navbar pagination popup sidebar toolbar".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "alert banner cookie cookies dialog menu navigation newsletter notice promo related share sharing social subscribe "
    "widget".split()
)
# Neutral words that only qualify another keyword, as in site-footer or share-buttons.
_QUALIFIERS = frozenset(
    "area article articles bar block body bottom box btn button buttons col column container content desktop entry "
    "form global icons inner item items js left link links list main mobile outer page panel post posts primary reader "
    "right row secondary section side signup site slot sticky stories text thread tools top unit user wrap "
    "wrapper".split()
)
_NAME_WORDS = _ADVERT_AND_COMMENT_WORDS | _LAYOUT_WORDS | _AMBIGUOUS_WORDS | _QUALIFIERS

_MARKUP = re.compile(
    rf"""<(?:({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    |!--(?:-?>|.*?(?:--!?>|\Z))
    |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_LETTERS = re.compile(r"[a-z]+")
_LINKED_HOST = re.compile(
    r"""href\s*+=\s*+["']?(?:https?:)?//(?:www\.)?([^/?#:\s"']++)"""
)


class BoilerplateConfidence(IntEnum):
    """Confidence that an element is boilerplate, based on its markup."""

    NONE = 0
    # The class or id is ambiguous and could also describe a section's topic.
    POSSIBLE = 1
    # The element is a form or is named after a layout component.
    LIKELY = 2
    # The element is hidden, has a boilerplate tag or role, or contains adverts or comments.
    CERTAIN = 3


@dataclass(eq=False)
class Node:
    """A block element. ``label`` combines its tag with its first class or its id, with digits removed."""

    tag: str
    label: str
    parent: "Node | None" = None
    mark: BoilerplateConfidence = BoilerplateConfidence.NONE
    children: list["Node"] = field(default_factory=list)


@dataclass(eq=False)
class Block:
    """Whitespace-normalised text between two block boundaries. ``cites`` is true if it contains an external link."""

    node: Node
    text: str
    link_share: float
    cites: bool

    @property
    def prose_chars(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_share)


@dataclass
class _SkippedElement:
    """An open inline element whose text is skipped, with its enclosing ``block`` and same-tag nesting ``depth``."""

    tag: str
    block: Node
    depth: int = 1


def _unescape_html(text: str) -> str:
    # Truncate long numeric character references, as Python cannot parse integers with thousands of digits.
    # Eight digits already exceed the maximum code point.
    return html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _classify_name(name: str, is_class: bool) -> BoilerplateConfidence:
    """Return the boilerplate confidence for a class, id or role name.

    Normally every word must be a known keyword: ``share-buttons`` matches, but ``market-share`` does not. A class
    with an advert, comment or layout keyword can also match partially. Ids cannot, as they may be generated from
    heading text.
    """
    words = set(_LETTERS.findall(name))
    all_words_known = words <= _NAME_WORDS
    # Classes such as has-comments or tag-advertising describe the article rather than the element's purpose.
    is_component_class = is_class and not name.startswith(
        ("has-", "with-", "no-", "tag-", "category-")
    )
    if words & _ADVERT_AND_COMMENT_WORDS and (all_words_known or is_component_class):
        return BoilerplateConfidence.CERTAIN
    if words & _LAYOUT_WORDS and (all_words_known or is_component_class):
        return (
            BoilerplateConfidence.LIKELY
            if all_words_known
            else BoilerplateConfidence.POSSIBLE
        )
    return (
        BoilerplateConfidence.POSSIBLE
        if all_words_known and words & _AMBIGUOUS_WORDS
        else BoilerplateConfidence.NONE
    )


def _parse_attributes(attributes: str) -> tuple[list[str], list[str], str, bool]:
    """Parse an element's attribute string into ``(classes, ids, role, is_hidden)``."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    is_hidden = (
        "hidden" in values
        or _INVISIBLE_STYLE.search(values.get("style", "")) is not None
    )
    return (
        values.get("class", "").split(),
        values.get("id", "").split(),
        values.get("role", ""),
        is_hidden,
    )


def _is_inline_advert(attributes: str) -> bool:
    classes, ids, _, is_hidden = _parse_attributes(attributes)
    return is_hidden or any(
        _classify_name(name, name in classes) == BoilerplateConfidence.CERTAIN
        and _ADVERT_WORDS.intersection(_LETTERS.findall(name))
        for name in classes + ids
    )


def _build_node(tag: str, attributes: str, parent: Node) -> Node:
    tag_confidence = (
        BoilerplateConfidence.CERTAIN
        if tag in _BOILERPLATE_TAGS
        else (
            BoilerplateConfidence.LIKELY
            if tag == "form"
            else BoilerplateConfidence.NONE
        )
    )
    if not attributes:
        return Node(tag, tag, parent, tag_confidence)
    classes, ids, role, is_hidden = _parse_attributes(attributes)
    # Ignore heading ids, which are anchors derived from the heading text.
    names = classes if tag in HEADING_TAGS else classes + ids
    role_confidence = (
        BoilerplateConfidence.CERTAIN
        if is_hidden or role in _BOILERPLATE_ROLES
        else _classify_name(role, False)
    )
    confidence = max(
        tag_confidence,
        role_confidence,
        *(_classify_name(name, name in classes) for name in names),
    )
    return Node(
        tag,
        "-".join([tag, *_LETTERS.findall(names[0] if names else "")]),
        parent,
        confidence,
    )


class _OpenElementStack:
    """Stack of open block elements, innermost on top. Operations are amortised O(1) regardless of nesting depth."""

    def __init__(self, root: Node):
        self.innermost = root
        self._nodes = {root}
        self._by_tag = defaultdict(list)

    def __contains__(self, node: Node) -> bool:
        return node in self._nodes

    def has(self, tag: str) -> bool:
        """Return whether an element with this tag is open."""
        return bool(self._by_tag[tag])

    def close(self, tag: str) -> None:
        """Close the innermost element with this tag and all of its open descendants."""
        parent = self._by_tag[tag][-1].parent
        while self.innermost is not parent:
            self._nodes.remove(self._by_tag[self.innermost.tag].pop())
            self.innermost = self.innermost.parent

    def open(self, tag: str, attributes: str) -> Node:
        """Apply any implied end tags, then open and return a new element."""
        while self.innermost.tag == "p" or self.innermost.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self.close(self.innermost.tag)
        node = self.innermost = _build_node(tag, attributes, self.innermost)
        node.parent.children.append(node)
        self._nodes.add(node)
        self._by_tag[tag].append(node)
        return node


def parse(page: str, host: str | None = None) -> tuple[list[Node], list[Block]]:
    """Parse a page into its block elements (root first) and text blocks, both in document order.

    ``host`` is the page's hostname, used to detect external links.

    Missing end tags are inferred, unmatched end tags are ignored, and nesting depth is unlimited. Form controls, media,
    templates and inline adverts are skipped along with their contents. A skipped element ends no later than its
    enclosing block, or at the next block boundary if the page has no end tag of that type.
    """
    nodes, blocks, text_parts = [Node("body", "body")], [], []
    stack, page_host, skipped_element = (
        _OpenElementStack(nodes[0]),
        (host or "").removeprefix("www."),
        None,
    )
    in_link = in_external_link = has_external_link = False
    link_chars = 0

    def flush_block() -> None:
        nonlocal link_chars, has_external_link
        raw_text = "".join(text_parts)
        if text := " ".join(_unescape_html(raw_text).split()):
            blocks.append(
                Block(
                    stack.innermost,
                    text,
                    min(link_chars / len(raw_text.strip()), 1.0),
                    has_external_link,
                )
            )
        text_parts.clear()
        link_chars, has_external_link = 0, False

    tokens = _MARKUP.split(page.removeprefix("\ufeff")) + [None] * 4
    closed_tags = {tag.lower() for tag in set(compress(tokens[3::5], tokens[2::5]))}
    for text, is_end_tag, tag, attributes in zip(
        tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if text and not skipped_element:
            text_parts.append(text)
            link_chars, has_external_link = (
                link_chars + in_link * len(text),
                has_external_link or in_external_link,
            )
        tag = tag and tag.lower()
        if tag in _BLOCK_TAGS:
            if is_end_tag and not stack.has(tag):
                continue
            if text_parts:
                flush_block()
            if is_end_tag:
                stack.close(tag)
            else:
                nodes.append(stack.open(tag, attributes))
            if skipped_element and (
                skipped_element.block not in stack
                or skipped_element.tag not in closed_tags
            ):
                skipped_element = None
        elif tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
            in_external_link = in_link and any(
                link_host != page_host
                for link_host in _LINKED_HOST.findall(attributes.lower())
            )
        elif tag == "br":
            text_parts.append(" ")
        elif tag == "hr":
            flush_block()
        elif skipped_element:
            if tag == skipped_element.tag and not attributes.endswith("/"):
                skipped_element.depth += -1 if is_end_tag else 1
                skipped_element = skipped_element if skipped_element.depth else None
        elif tag and not is_end_tag and not attributes.endswith("/"):
            if tag in _NON_PROSE_TAGS or (
                tag in ("span", "ins") and _is_inline_advert(attributes)
            ):
                skipped_element = _SkippedElement(tag, stack.innermost)
    flush_block()
    return nodes, blocks
