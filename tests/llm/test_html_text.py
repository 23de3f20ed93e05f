"""Tests for article extraction from sample pages and synthetic HTML layouts."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoutline.llm import queries
from scoutline.llm.html_text import extract_page_content
from tests.llm.samples import collect_sorted_by_id, read_sample_rows
from tests.support import data_dir

PARAGRAPHS = [
    f"Part {n} tells, at some length, what happened. " * 3 + "It ends."
    for n in range(4)
]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
ARTICLE = "\n".join(["Title", *PARAGRAPHS])
MENU = "<ul>" + "<li><a href='/x'>Another page, too</a>" * 9 + "</ul>"
USER_COMMENT = "<p>" + "I disagree, strongly, with this. " * 30 + "</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU}</header><main><article><header><h1>Title</h1>
        </header>{BODY}<aside>{USER_COMMENT}</aside><footer>Filed under news.</footer></article>
        <section id=comments><article>{USER_COMMENT * 5}</article></section></main>""",
    "named boxes": f"""<body class="has-sidebar"><div class=cookieNotice>{USER_COMMENT}</div>
        <div class=post><h1>Title</h1><div class=entry>{BODY}</div><div class="ad-slot">Buy, now.
        </div></div><div role=complementary>{USER_COMMENT}</div><form><p>Your name, please.</form>""",
    "meaningless names": f"""<div class=a1>{MENU}</div><div class=b>We use cookies.</div>
        <div class=c><h1>Title</h1>{BODY}<div class=d>Buy now</div>{MENU}</div>
        <div class=e>{'<div class=f><p>Nice post, thanks.</p></div>' * 9}</div>
        <div class=g><p>All rights reserved.</p></div>""",
    "numbered and generated names": f"""<div class=c1><p>We use cookies, like everyone.</div>
        <div class="c2 x3ad7f"><h1>Title</h1>{BODY}</div>
        <div class=c3>{f'<div class=c4><p>{PARAGRAPHS[0]}</div>' * 9}</div>""",
    "no names": f"""<div><div>{MENU}<p>Welcome, stranger.</div><div><h1>Title</h1>{BODY}</div>
        <div><p>All rights reserved.</div></div>""",
    "boxes as paragraphs": f"""<div><h1>Title</h1>{BODY.replace("p>", "div>")}</div>
        <div>Imprint.</div>""",
    "blank lines": f"<div>{MENU}</div><div><h1>Title</h1>{'<br> <br/>'.join(PARAGRAPHS)}</div>",
    "sections": f"<section id=a><h1>Title</h1>{BODY}</section><section id=b><p>Bye.</section>",
    "table": f"""<table><tr><td>{MENU}<p>About us.<td><h1>Title</h1>{BODY}</table>
        <div>Imprint</div>""",
    "form around all": f"<form><div class=with-sidebar><h1>Title</h1>{BODY}</div>{MENU}</form>",
}


def test_extracts_exact_article_text_from_sample_pages(spark):
    def extract_expected_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (re.sub("<.*?>", "", block) for block in re.split("<p>", inner_html))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_sample_rows("pages", "sf0.1")
    rows = [
        (page["page_id"], page["url"], extract_expected_text(page["html"]))
        for page in pages
    ]
    expected = sorted((*row, len(row[2])) for row in rows)
    assert (
        collect_sorted_by_id(queries.html_extraction(spark, data_dir("sf0.1")))
        == expected
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_synthetic_layouts(layout):
    assert extract_page_content(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize(
    "page",
    [
        f"<article class='post has-comments'><h2>Title</h2>{BODY}</article><footer>Bye.</footer>",
        f"<article class='tag-social-media category-ads'><h2>Title</h2>{BODY}</article>",
        f"<div class=page-with-sidebar><div><h2>Title</h2>{BODY}</div><div class=sidebar>{USER_COMMENT}",
        f"<h1>Title</h1><div class=hasSidebar>{BODY}<aside>{USER_COMMENT}</aside></div>",
        f"<form><div id=content><h2>Title</h2>{BODY}</div>{MENU}</form>",
    ],
    ids=["has", "topics", "with", "camel case", "form"],
)
def test_article_wrappers_and_classes_are_not_treated_as_boilerplate(page):
    assert extract_page_content(page) == ARTICLE


@pytest.mark.parametrize(
    "layout",
    [
        "<article><h1>Title</h1>{}</article>",
        "<main><div><h2>Title</h2></div>{}</main>",
        "<div><h1>Title</h1>{}</div>",
        "<div class=post><div><h2>Title</h2></div>{}</div>",
    ],
    ids=["article", "main", "titled box", "wrapped title"],
)
@pytest.mark.parametrize(
    "box", ["<div>{}</div>", "<div><div>{}</div></div>", "<table><tr><td>{}</table>"]
)
def test_keeps_wrapped_sections_regardless_of_length(layout, box):
    long = f"<p>{PARAGRAPHS[0]}</p>"
    short = "<p>So it was.</p>"
    for body in (
        box.format(long * 9) + box.format(f"<h2>More</h2>{long}"),
        "".join(map(box.format, [short, f"<p>{PARAGRAPHS[1] * 40}</p>", long, short])),
        long * 50 + box.format(short) + box.format("Bare words"),
    ):
        article = layout.format(
            f"{body}<div>{MENU}</div><div><div class=ad>Buy, now.</div></div>"
        )
        page = f"<div><p>Welcome, stranger.</div>{article}<div><p>All rights reserved.</div>"
        assert extract_page_content(page).split("\n") == [
            "Title",
            *re.findall(">([^<]+)<", body),
        ]


def test_keeps_figure_captions():
    figure = "<figure><img src=x><figcaption>The place</figcaption></figure>"
    assert (
        extract_page_content(f"<article><h1>Title</h1>{BODY}{figure}")
        == ARTICLE + "\nThe place"
    )


def test_smoothing_keeps_short_blocks_within_article():
    short_blocks = "<h2>More</h2><ul><li>one<li>two</ul><table><tr><td>3<td>4</table><blockquote><p>No"
    page = f"<div><h1>Title</h1>{BODY}{short_blocks}</div><div class=x><ul><li>one<li>two</ul></div>"
    assert extract_page_content(page) == ARTICLE + "\nMore\none\ntwo\n3\n4\nNo"


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("just text", "just text"),
        (f"<nav>{MENU}</nav><article></article><footer>Bye.</footer>", ""),
        ("<P>a &amp;lt; b&#x1F600;\n\t c<b>d</b> 1 < 2<br>e", "a &lt; b😀 cd 1 < 2 e"),
        (
            '<p title="a>b">x<!-- <p>y --><script>"</p>z"</script><style>p{}</style>',
            "x",
        ),
        ("<p>x<span hidden>y</span><button>z</button><svg><text>w</text></svg>.", "x."),
        ("<p>x<script>never closed<p>y", "x"),
        ("<![bogus]><?xml ?></div></p><p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
)
def test_strips_markup(page, text):
    assert extract_page_content(page) == text


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert (
        extract_page_content("<article>" + "<p>One, two." * 50_000).count("\n")
        == 49_999
    )
    assert extract_page_content("<div>" * 50_000 + "Deep." + "</b>" * 50_000) == "Deep."


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <a href=x> </a> <li> <div hidden> <!-- " < x.'.split()
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    text = extract_page_content(" ".join(fragments))
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())
