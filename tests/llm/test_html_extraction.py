"""Tests for HTML main text extraction. All sites and user comments are synthetic."""

import html
import json
import re
from collections import Counter, defaultdict
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewatch.llm import html_extraction, queries
from lanewatch.llm.dom import parse
from lanewatch.llm.html_extraction import (
    extract_main_text,
    induce_wrappers,
    extract_page_text,
)
from lanewatch.llm.tree_matching import match, serialize_shape, slots_of
from tests.llm.corpora import collect_by_id, generate_text, with_clashing_columns
from tests.support import read_records

# Layouts without semantic tags or class names, where boilerplate is only detectable by comparing pages from the same host.
DIV_TEMPLATE = """<div class=a1><div>The Daily Example</div><div><a href=/>Home</a> <a href=/{n}>Issue {n}</a></div></div>
{optional}<div class=b2><div class=c3><h1>{title}</h1><p>Tell your friends about us!</p>{body}
<div class=z9>{advert}</div><p>{legal}</p></div>
<div class=d4><h3>Weather</h3><p>{aside}</p></div></div><div class=e5><p>{legal}</p></div>"""
TABLE_TEMPLATE = """<table><tr><td><a href=/{n}>Back</a><td class=x><h2>{title}</h2>{body}<td class=y>{aside}</table>
<div><h3>{n} Comments</h3><div><p>{remarks}</div></div><center>{legal}</center>"""
SEMANTIC_TEMPLATE = """<form><header><h1>Example</h1></header><div class="page has-sidebar"><main><article><header><h1>{title}</h1>
<p>By {aside}</p></header>{body}<div class="ad-slot">{advert}</div><ul><li><a href=/1>{aside}</a></ul></article>
<section id=comments><article><p>{remarks}</p></article></section></main><aside>{aside}</aside></div></form>"""
FRAGMENTS = "< > </ <p <div <li <h1> <article> <header> </div> <a\thref=x> = ' x &# <!-- <td>".split(
    " "
)


def generate_site(layout, host, num_pages, first_id=0):
    pages, expected = [], {}
    for n in range(first_id, first_id + num_pages):
        title, *paragraphs = [
            generate_text(n, 6),
            *(generate_text(1000 * n + k, 40, 40) for k in range(1, 2 + n % 5)),
        ]
        page = layout.format(
            n=n,
            title=title,
            body="".join(f"<p>{paragraph}" for paragraph in paragraphs),
            optional="<div class=q7><p>We value your privacy.</div>" * (n % 3 == 0),
            advert=generate_text(-(n % 3) - 0.5, 12),
            aside=generate_text(n + 0.1, 8),
            remarks=generate_text(n + 0.2, 400),
            legal=generate_text(0.3, 300),
        )
        pages.append((n, f"https://{host}/{n}", page))
        expected[n] = "\n\n".join([title, *paragraphs])
    return pages, expected


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def collect_texts(df):
    return {page_id: row.text for page_id, row in collect_by_id(df, "page_id").items()}


def test_tree_matching_preserves_order_and_depth():
    def make_tree(label, *children):
        return label, tuple(
            make_tree(child) if isinstance(child, str) else child for child in children
        )

    assert match(make_tree("r", "a", "b", "c"), make_tree("r", "c", "a", "b"))[0] == 3
    assert match(make_tree("r", make_tree("x", "a")), make_tree("r", "a")) == (1, {})
    assert match(
        make_tree("r", make_tree("d", "p", "q")),
        make_tree("r", "d", make_tree("d", "q")),
    ) == (3, {0: (1, {1: (0, {})})})


@cache
def plain_matching_size(trees: tuple, references: tuple) -> int:
    """Compute the simple tree matching size of two forests by recursively pairing their first trees or skipping either."""
    if not trees or not references:
        return 0
    (label, children), (ref_label, ref_children) = trees[0], references[0]
    pair_score = (1 + plain_matching_size(children, ref_children)) * (
        label == ref_label
    )
    subproblems = (
        (trees[1:], references[1:]),
        (trees[1:], references),
        (trees, references[1:]),
    )
    return max(
        score + plain_matching_size(*subproblem)
        for score, subproblem in zip((pair_score, 0, 0), subproblems)
    )


def validate_and_count_matches(tree: tuple, reference: tuple, pairs: dict) -> int:
    ref_indices = [pairs[index][0] for index in sorted(pairs)]
    assert tree[0] == reference[0] and ref_indices == sorted(set(ref_indices))
    return 1 + sum(
        validate_and_count_matches(tree[1][index], reference[1][ref_index], child_pairs)
        for index, (ref_index, child_pairs) in pairs.items()
    )


FORESTS = st.recursive(
    st.just(()),
    lambda children: st.lists(st.tuples(st.sampled_from("abc"), children)).map(tuple),
)


@settings(deadline=None, max_examples=300)
@given(FORESTS, FORESTS)
def test_tree_matching_agrees_with_naive_implementation(children, other_children):
    tree = "r", children
    for reference in (("r", other_children), ("r", other_children + children), tree):
        size, pairs = match(tree, reference)
        assert (
            size
            == validate_and_count_matches(tree, reference, pairs)
            == plain_matching_size((tree,), (reference,))
        )


def test_wrapper_induction_matches_brute_force_counts(spark):
    pages, _ = generate_site(DIV_TEMPLATE, "news.example", 30)
    (wrapper,) = induce_wrappers(make_pages_df(spark, pages * 2)).collect()
    blocks_by_slot = defaultdict(set)
    for page_id, _, page in pages:
        nodes, blocks = parse(page)
        shape, positions = serialize_shape(nodes)
        for block in blocks:
            blocks_by_slot[
                slots_of(shape, wrapper.reference)[positions[block.node]]
            ].add((page_id, block.text))
    expected = {}
    for slot, slot_blocks in blocks_by_slot.items():
        page_count, text_counts = len({page_id for page_id, _ in slot_blocks}), Counter(
            text for _, text in slot_blocks
        )
        expected[slot] = (
            page_count,
            sum(count > 0.6 * page_count for count in text_counts.values()),
            len(text_counts) / len(slot_blocks),
        )
    assert (
        wrapper.reference
        == Counter(
            serialize_shape(parse(page)[0])[0] for *_, page in pages
        ).most_common(1)[0][0]
    )
    assert {
        s["place"]: (s["pages"], len(s["constants"]), s["variety"])
        for s in json.loads(wrapper.slots)
    } == expected


def test_recrawled_article_is_not_treated_as_boilerplate(spark):
    article = f"<article><h1>Title</h1><p>{generate_text(-1.5, 40, 40)}<p>{generate_text(-2.5, 40, 40)}</article>"
    footers = (
        "<footer>Served at 12:0{n}</footer>",
        "<div>Served at 12:0{n}</div>",
        "<p>Served on {day}</p>",
    )
    pages, expected = [], {}
    for site_index, (footer, num_fetches, num_other_pages) in enumerate(
        (template, *sizes) for template in footers for sizes in ((4, 0), (7, 3))
    ):
        layout, first_id = "<article><h1>{title}</h1>{body}</article>" + footer.format(
            n=0, day="x"
        ), 100 * (site_index + 1)
        rows, articles = generate_site(
            layout, f"{site_index}.example", num_other_pages, first_id
        )
        recrawls = {
            first_id + 50 + n: article + footer.format(n=n, day=generate_text(n, 2))
            for n in range(num_fetches)
        }
        pages += rows + [
            (page_id, f"https://{site_index}.example/", page)
            for page_id, page in recrawls.items()
        ]
        expected |= articles | dict.fromkeys(
            recrawls, extract_page_text(article, None, {})
        )
    assert collect_texts(extract_main_text(make_pages_df(spark, pages))) == expected


def test_keeps_variable_slot_despite_ambiguous_class_name(spark):
    layout = "<article><h1>{title}</h1>{body}<div class=notice>{aside}</div><div class=share>Pass it on</div></article>"
    pages, articles = generate_site(layout, "court.example", 3, 1)
    expected = {
        n: f"{text}\n\n{generate_text(n + 0.1, 8)}" for n, text in articles.items()
    }
    assert collect_texts(extract_main_text(make_pages_df(spark, pages))) == expected
    assert extract_page_text(pages[0][2], None, {}) == articles[1]


def test_tie_breaking_prefers_larger_layout_and_first_article(spark):
    small_page = "<div><p>one</div>"
    large_page = "<div><h1>two</h1><p>three</div>"
    wrappers_df = induce_wrappers(
        make_pages_df(
            spark, [(1, "a.example", small_page), (2, "a.example", large_page)]
        )
    )
    assert wrappers_df.first().reference == serialize_shape(parse(large_page)[0])[0]
    assert (
        extract_page_text("<article>one</article><article>two</article>", None, {})
        == "one"
    )


@pytest.mark.parametrize(
    "part",
    [
        '<section id="social-policy"><p>kept</section>',
        '<h2 id="related-work">kept</h2>',
        '<h2 id="market-share">kept</h2>',
        '<h2 id="advertising">kept</h2>',
        '<table class="share-prices"><tr><td>kept</table>',
        '<ul><li><a href="https://journal.example/1">kept</a></ul>',
        '<p>kept<ul><li><a href="https://www.news.example/1">a menu</a></ul><div class="share-buttons">Share</div>',
        '<p>kept<div id="site-footer">Imprint</div><div class="acme-comments">First!</div>',
    ],
)
def test_boilerplate_removal_keeps_partial_name_matches_and_external_links(part):
    page = f"<article><h1>T</h1><p>a first paragraph{part}</article>"
    assert (
        extract_page_text(page, None, {}, "news.example")
        == "T\n\na first paragraph\n\nkept"
    )


@pytest.mark.parametrize(
    "wrapper", ['<div class="content sidebar-right">{}</div>', "<form>{}</form>"]
)
def test_main_content_container_is_not_treated_as_boilerplate(wrapper):
    body = generate_text(1, 60, 60)
    comments = f"<div class=comments>{generate_text(2, 500)}</div>"
    page = (
        wrapper.format(f"<h2>Title</h2><p>{body}<div class=sidebar>About us</div>")
        + comments
    )
    assert extract_page_text(page, None, {}) == f"Title\n\n{body}"
    assert (
        extract_page_text(
            f"<article>A brief note</article>{wrapper.format(body)}", None, {}
        )
        == "A brief note"
    )


@pytest.mark.parametrize("depth", [50, 100, 30_000])
def test_removes_boilerplate_at_any_nesting_depth(depth):
    page = "<h1>T</h1><p>text<div class=comments><div><p>a remark</div></div><footer><p>Imprint</footer>"
    assert (
        extract_page_text("<div>" * depth + page + "</section>" * depth, None, {})
        == "T\n\ntext"
    )


def test_slot_assignment_is_stable_under_insertions():
    def get_slots(page, reference):
        nodes, blocks = parse(page)
        shape, positions = serialize_shape(nodes)
        return [
            slots_of(shape, serialize_shape(parse(reference)[0])[0])[
                positions[block.node]
            ]
            for block in blocks
        ]

    reference = "<div><h1>t</h1><p>a</div><div><p>foot</div>"
    title_slot, body_slot, footer_slot = get_slots(reference, reference)
    extended_page = "<div>new</div><div><h1>u</h1><p>b<p>c</div><div><p>foot</div>"
    assert get_slots(extended_page, reference)[1:] == [
        title_slot,
        body_slot,
        body_slot,
        footer_slot,
    ]
    assert len({title_slot, body_slot, footer_slot}) == 3


@pytest.mark.parametrize("folder_name", ["small_dir", "sample_dir"])
def test_sample_pages_match_reference(spark, request, folder_name):
    data_dir = request.getfixturevalue(folder_name)
    expected = []
    for page in read_records(data_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, block_texts))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.html_extraction(spark, data_dir).collect()) == expected


def test_learns_templates_per_host_ignoring_duplicate_pages(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(html_extraction, "PAGES_PER_PART", 7)
    sites = [
        generate_site(layout, f"site{n}.example", 30, 100 * n)
        for n, layout in enumerate((DIV_TEMPLATE, TABLE_TEMPLATE, SEMANTIC_TEMPLATE), 1)
    ]
    pages, expected = [page for rows, _ in sites for page in rows], sites[0][1] | sites[
        1
    ][1] | sites[2][1]
    pages += [(n, *pages[0][1:]) for n in range(1000, 1200)]
    expected |= dict.fromkeys(range(1000, 1200), expected[100])
    assert collect_texts(extract_main_text(make_pages_df(spark, pages))) == expected
    assert extract_page_text(pages[0][2], None, {}) != expected[100]


def test_rare_layout_keeps_its_slots_on_large_host(spark):
    rare = generate_site(DIV_TEMPLATE, "news.example", 30, 100)
    common = generate_site(TABLE_TEMPLATE, "news.example", 1600, 1000)
    assert (
        collect_texts(extract_main_text(make_pages_df(spark, rare[0] + common[0])))
        == rare[1] | common[1]
    )


def test_host_with_many_layouts_keeps_all_slots_with_bounded_row_size(
    spark, no_broadcasts
):
    pages, expected = generate_site(SEMANTIC_TEMPLATE, "small.example", 5, 1)
    layouts = [
        f"<div class=x{first}{second}>{DIV_TEMPLATE}</div>"
        for first in "abcdefgh"
        for second in "abcdefgh"
    ]
    for n, layout in enumerate(layouts, 1):
        rows, articles = generate_site(layout, "news.example", 30, 100 * n)
        pages = pages + rows
        expected = expected | articles
    wrappers_df = induce_wrappers(make_pages_df(spark, pages))
    assert max(len(str(row)) for row in wrappers_df.collect()) < 3000

    new_pages, articles = generate_site(
        f"<div class=new></div>{layouts[5]}", "news.example", 1, 77
    )
    new_pages += [
        (78, "https://news.example/78", None),
        (79, None, "<p>alone"),
        (80, *new_pages[0][1:]),
    ]
    expected |= articles | {78: "", 79: "alone", 80: articles[77]}
    assert (
        collect_texts(
            extract_main_text(make_pages_df(spark, pages + new_pages), wrappers_df)
        )
        == expected
    )


def test_reuses_wrappers_for_later_crawl(spark):
    wrappers_df = induce_wrappers(
        make_pages_df(spark, generate_site(DIV_TEMPLATE, "news.example", 30)[0])
    )
    new_pages, expected = generate_site(DIV_TEMPLATE, "user@NEWS.example:8080", 1, 77)
    assert (
        collect_texts(extract_main_text(make_pages_df(spark, new_pages), wrappers_df))
        == expected
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<article><h1>T</h1><p>one<div class=comments><p>a far longer remark</div></article>",
            ["T", "one"],
        ),
        (
            "<div><div class=post-header><h1>Long title</h1>by me</div><div><p>one<p>two",
            ["Long title", "one", "two"],
        ),
        (
            "<div><div>one</div><div>by far the longest</div></div>",
            ["one", "by far the longest"],
        ),
        (
            "<p>one <span class=ad>BUY</span> <span class=comment>two</span> <span hidden>x</span>",
            ["one two"],
        ),
        (
            "<article><p>one<section><h2>Related work</h2><p>two",
            ["one", "Related work", "two"],
        ),
        (
            "<article><p>one<h2>Sources</h2><ol><li><a href=/1>a</a><li><a href=/2>b</a>",
            ["one", "Sources", "a", "b"],
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
    ],
    ids=[
        "comments",
        "title",
        "plain divs",
        "inline advert",
        "section",
        "sources",
        "long references",
    ],
)
def test_extracts_single_page_without_wrapper(page, blocks):
    assert extract_page_text(page, None, {}).split("\n\n") == blocks


@pytest.mark.parametrize(
    "between",
    [
        "</p><video><p>Your browser cannot play this.</p></video>",
        "</p><BUTTON><div>Share</div> this</BUTTON>",
        "</p><template><template><p>a</p></template><p>b</p></template>",
        "<span class=ad><span>Buy</span> now</span>",
        "<span class=ad>left open <span>here</span>",
        "</p><label>never closed",
    ],
)
def test_removes_control_and_ad_subtrees_but_keeps_surrounding_text(between):
    assert (
        extract_page_text(f"<article><p>one{between}<p>two</article>", None, {})
        == "one\n\ntwo"
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_lines = generate_text(1, 200_000).split("\n")
    cases = [
        (None, ""),
        ("", ""),
        ("bare  1 < 2 &amp;amp; &#x1F642;&eacute;", "bare 1 < 2 &amp; 🙂é"),
        (
            "<P title='a>b'>in<b>line</B><br>next</div><!--<p>x--><p hidden>x<p>end<script>'<p>",
            "inline next\n\nend",
        ),
        (
            "<nav>only</nav><footer>furniture</footer><button>Go</button><svg><text>x</text></svg>",
            "",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        (
            "".join(f"<h2>{line}</h2><p>{line}" for line in long_lines),
            "\n\n".join(f"{x}\n\n{x}" for x in long_lines),
        ),
    ]
    rows = [
        (n, url, page)
        for url in ("http://a.example/", None, "not a url")
        for n, (page, _) in enumerate(cases)
    ]
    rows += [rows[2], (None, *rows[2][1:])]
    result = extract_main_text(
        with_clashing_columns(make_pages_df(spark, rows))
    ).collect()
    assert len(result) == len(rows)
    assert all(
        row.text == cases[2 if row.page_id is None else row.page_id][1]
        for row in result
    )
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_page_text("".join(fragments), None, {}).split("\n\n")
    )
