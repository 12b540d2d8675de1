"""Tests for HTML parsing, tree matching and main text extraction. All pages and URLs are synthetic."""

from __future__ import annotations

import random

import pytest

from martwright.llm import html_tree
from martwright.llm.html_tree import Page, match_trees
from martwright.llm.html_wrappers import extract_main_text, induce_wrappers
from martwright.sources.literals import values
from tests.llm.corpora import NO_BROADCAST_CONF, with_clashing_columns
from tests.support import collect_sorted_rows, settings


def extract_page_texts(spark, *pages):
    rows = [(index, *page) for index, page in enumerate(pages)]
    pages_df = with_clashing_columns(
        values(spark, rows, "page_id bigint, url string, html string")
    )
    return [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df, induce_wrappers(pages_df)), "page_id", "text"
        )
    ]


def make_page_without_semantic_markup(*paragraphs, banner=""):
    """Build a page in which no tag or class distinguishes the main content from boilerplate."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return f'{banner}<div id="a1">Site of sites</div><div class="b">{body}<p>Tell a friend</div><div>Fine print</div>'


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p> a <b>b</b>c\n\t d&nbsp;&amp;&#233;&lt;p&gt;<br>e<P>f",
            ["a bc d &é<p>", "e", "f"],
        ),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            '<a title="a > b" href=x>1 < 2</a></div></p><ul><li>a<li>b</ul>',
            ["1 < 2", "a", "b"],
        ),
        ('<p>cut off<a href="/som', ["cut off"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["text", "unseen", "stray tags", "cut off", "deep"],
)
def test_parses_html_leniently(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


def test_match_trees_preserves_order_and_depth_and_prefers_equal_text():
    left = Page("<p>a<p>end</p><div><p>x</div>")
    right = Page("<h1>new</h1><p>b<p>c<p>end</p><ul><p>x</ul>")
    _, pairs = match_trees(left.tree, right.tree)
    texts = {
        left.leaves[left_leaf[1]][0].text: right.leaves[right_leaf[1]][0].text
        for left_leaf, right_leaf in pairs
    }
    assert texts == {"a": "b", "end": "end"}


def test_removes_boilerplate_shared_across_host_and_keeps_varying_content(spark):
    many_lines = [f"line {i}" for i in range(20_000)]
    with settings(spark, NO_BROADCAST_CONF):
        texts = extract_page_texts(
            spark,
            ("http://a.test/1", make_page_without_semantic_markup("One story")),
            (
                "https://A.test:8080/2?x",
                make_page_without_semantic_markup(
                    "Another story", "Fine print", banner="<h4>Today only</h4>"
                ),
            ),
            ("http://a.test/3", make_page_without_semantic_markup(*many_lines)),
            ("http://alone.test/", make_page_without_semantic_markup("One story")),
        )
    assert texts[:3] == [
        "One story",
        "Today only\nAnother story\nFine print",
        "\n".join(many_lines),
    ]
    assert texts[3] == "Site of sites\nOne story\nTell a friend\nFine print"


@pytest.mark.parametrize(
    ("lengths", "depth"),
    [
        ((4, 60, 80, 200), 0),
        ((200, 3000, 3100), 0),
        ((3000, 3100), 0),
        ((2, 4, 6), 5000),
    ],
    ids=["short exemplar", "long exemplar", "all very long", "deep"],
)
def test_removes_mid_content_boilerplate_at_any_tree_width_and_depth(
    spark, lengths, depth
):
    stories = [[f"Part {i} of {length}" for i in range(length)] for length in lengths]
    with_boilerplate = [
        [*story[: len(story) // 2], "Read on below", *story[len(story) // 2 :]]
        for story in stories
    ]
    pages = [
        (
            "http://a.test/",
            make_page_without_semantic_markup(*paragraphs, banner="<div>" * depth),
        )
        for paragraphs in with_boilerplate
    ]
    assert [text.split("\n") for text in extract_page_texts(spark, *pages)] == stories


def test_long_list_and_short_list_matching_give_same_result(monkeypatch):
    rng = random.Random(1)

    def generate_html(depth):
        if not depth or rng.random() < 0.3:
            return f"{rng.randrange(30)}<br>"
        tag = rng.choice(["div", "div", "section"])
        return f"<{tag}>{''.join(generate_html(depth - 1) for _ in range(rng.randrange(4)))}</{tag}>"

    for _ in range(200):
        trees = [
            Page("".join(generate_html(3) for _ in range(rng.randrange(15)))).tree
            for _ in range(2)
        ]
        expected = match_trees(*trees)
        with monkeypatch.context() as patch:
            patch.setattr(html_tree, "_LONG_LIST", 1)
            assert match_trees(*trees) == expected


def test_removes_rotating_banner_text(spark):
    slogans = ["Buy hats", "Buy socks", "Buy boots"]
    pages = [
        make_page_without_semantic_markup(
            f"The story number {n}", banner=f"<h4>{slogans[n % 3]}</h4>"
        )
        for n in range(9)
    ]
    texts = extract_page_texts(spark, *[("http://a.test/", page) for page in pages])
    assert texts == [f"The story number {n}" for n in range(9)]


def test_duplicate_pages_and_shared_article_lines_are_not_boilerplate(spark):
    duplicate_page = ("http://a.test/", "<div><p>The only story</div>")
    dated_page = ("http://a.test/", "<div><p>The only story</div><h6>Monday</h6>")
    signed_pages = [
        ("http://b.test/", f"<article><p>{story}<p>Yours, Ed</article>")
        for story in ("One", "Two")
    ]
    assert extract_page_texts(
        spark, duplicate_page, duplicate_page, dated_page, *signed_pages
    ) == [
        "The only story",
        "The only story",
        "The only story\nMonday",
        "One\nYours, Ed",
        "Two\nYours, Ed",
    ]


def test_detects_boilerplate_from_markup_without_a_wrapper(spark):
    article_html = """<form><header>Site</header><nav><a>Home</a></nav><div class="cookie-notice">Accept</div>
        <article><header><h1>Title</h1></header><p>The long story<div class=ad>Buy</div><p hidden>x<p>goes on
        <section id="comments"><article>First!</article></section></article><aside>More</aside></form>"""
    minimal_html = "<ul><li><a>Home</a></ul><p>Text with <a>a link</a> in it</p><footer>Us</footer>"
    texts = extract_page_texts(
        spark,
        (None, article_html),
        ("not an address", minimal_html),
        ("http://a.test/", None),
        (None, ""),
    )
    assert texts == ["Title\nThe long story\ngoes on", "Text with a link in it", "", ""]
