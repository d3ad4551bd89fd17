"""Tests for HTML text extraction. All pages are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import generate_prose
from threadmill.llm.html_extraction import (
    extract_article_text,
    extract_main_text,
    find_dense_ranges,
)
from threadmill.llm.html_lines import BOILERPLATE_KEYWORDS

FIRST, SECOND, THIRD, CHATTER = (generate_prose(40, seed) for seed in range(4))
MENU = "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(6))
BODY = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><h2>Part two</h2><p>{THIRD}</p><p>End.</p>"
ARTICLE = "\n".join(["Title", FIRST, "Short.", SECOND, "Part two", THIRD, "End."])
LAYOUTS = {
    "semantic elements": f"""<header><h1>Site</h1><p>Motto</p></header><nav><ul>{MENU}</ul></nav><main><article>
        <header><h1>Title</h1></header>{BODY}<footer>Filed under misc</footer></article>
        <section id="comments">{f"<article><p>{CHATTER}</p></article>" * 9}</section></main><aside>{CHATTER}</aside>""",
    "named boxes": f"""<div class="cookieNotice">{CHATTER}</div><div class="page has-sidebar"><div class="story">
        <h1>Title</h1>{BODY.replace("<h2>", '<div class="ad2">Buy now</div><h2>')}</div>
        <div id="sidebar"><p>{CHATTER}</p></div></div><form><label>Your name</label><input></form>""",
    "nameless boxes": f"""<div><ul>{MENU}</ul></div><div>This site stores cookies.</div><div><h1>Title</h1>
        <div class="c4ad9f">{BODY}</div></div><div><h3>About</h3><p>We write things.</p></div><div>© Nobody</div>""",
    "table layout": f"""<table><tr><td>Home<br>Archive<br>Contact<td><h1>Title</h1>{BODY}<td>Weather<br>Fine</table>""",
    "page inside a form": f"""<form><div class="menu">{MENU}</div><div><h1>Title</h1>{BODY}</div>Imprint</form>""",
    "sections": f"""<div><h1>Title</h1><section>{BODY.replace("<h2>", "</section><section><h2>")}</section>
        <section><h3>12 comments</h3>{f"<p>{CHATTER}" * 12}</section></div>""",
    "long nameless chatter": f"""<div><h1>Title</h1>{BODY}</div>
        <div>{f"<div><p>Someone</p><p>{CHATTER}</p></div>" * 9}</div>""",
    "paragraphs as boxes": f"<div><h1>Title</h1>{BODY.replace('p>', 'div>')}</div><div>Imprint</div>",
    "inset box": f"""<div>{MENU}</div><div><h1>Title</h1><p>{FIRST}<p>Short.<p>{SECOND}
        <div><h2>Part two</h2><p>{THIRD}</div><p>End.</div><div><p>About us<p>We write things.</div>""",
    "inset box under a lesser heading": f"""<div><h1><a href="/">Site</a></h1><p>Motto</div><div><h2>Title</h2>
        <p>{FIRST}<div><p>Short.<p>{SECOND}</div><h2>Part two</h2><p>{THIRD}<p>End.</div><div>Imprint</div>""",
    "text in boxes that look alike": f"""<div><h1>Title</h1><div class=text><p>{FIRST}<p>Short.<p>{SECOND}</div>
        <div class=text><h2>Part two</h2><p>{THIRD}<p>End.</div><div class=x><p>Weather<p>Fine</div></div>Imprint""",
    "labelled adverts": f"""<div>{MENU}</div><div><h1>Title</h1><p>Sponsored</p>
        {BODY.replace("<p>End", "<div><p>Advertisement<p>Buy now</div><p>End")}
        <div aria-label="Advertisement">Buy more</div></div><div>Imprint</div>""",
    "comments without a box": f"""<article><h1>Title</h1>{BODY}<h2>Comments</h2><h3>Someone</h3><p>{CHATTER}
        <h2>Leave a reply</h2><p>Be kind.</article>""",
    "no boxes at all": f"<ul>{MENU}</ul><h1>Title</h1>{BODY}<h3>3 Comments</h3><p>{CHATTER}<hr>© Nobody",
    "declared role": f'<div>{CHATTER}</div><div role="main"><header><h1>Title</h1></header>{BODY}</div>{CHATTER}',
    "headline above the article": f'<p>{CHATTER}<h1>Title</h1><div itemprop="articleBody">{BODY}</div>{CHATTER}',
    "names written together": f"""<div class="topnav">Home</div><div><h1>Title</h1>{BODY}
        <div class="commentlist">{CHATTER}</div><div id="sitefooter">{CHATTER}</div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = '<!DOCTYPE html><head><title>Tab</title><style>p{}</style><script>x = "</p><p>code"</script></head>'
    assert (
        extract_article_text(f"{head}<body><!-- <p>note</p> -->{LAYOUTS[layout]}")
        == ARTICLE
    )


@pytest.mark.parametrize(
    "source, text",
    [
        (
            "<p>  a \n\t b&nbsp;&amp;lt; <b>c</b><i>d</i> &#x1F600; 1 < 2 </p>",
            "a b &lt; cd 😀 1 < 2",
        ),
        (
            "<P title='a>b'>one<BR>two<p hidden>no<p>three <a href=x>link</a> and more",
            "one\ntwo\nthree link and more",
        ),
        (
            f"<p>&#{'9' * 5_000};<svg><text>drawn</text></svg><script>never closed",
            "\ufffd",
        ),
        (f"<nav>{MENU}</nav><footer>{CHATTER}</footer>", ""),
        ("plain text", "plain text"),
        (
            '<p>a <code><span class="comment">b</span></code><span class="share">Share</span>',
            "a b",
        ),
        ('<p>a<script src=/js/>code</script><script src="x"/><p>b', "a\nb"),
        (
            "<h1>C</h1><h2>Comments</h2><p>Use them.<h2>Loops</h2><p>Too.",
            "C\nComments\nUse them.\nLoops\nToo.",
        ),
    ],
    ids=[
        "references",
        "blocks",
        "broken",
        "no article",
        "no markup",
        "code",
        "slashes",
        "section about comments",
    ],
)
def test_converts_blocks_to_normalized_lines(source, text):
    assert extract_article_text(source) == text


@pytest.mark.parametrize("shape", ["{}", "top{}", "{}box", "site{}list", "x-{}2"])
def test_removes_elements_with_boilerplate_keywords_inside_article(shape):
    divs = "".join(
        f'<div class="{shape.format(keyword)}">{keyword}</div>'
        for keyword in sorted(BOILERPLATE_KEYWORDS - {"header"})
    )
    assert (
        extract_article_text(f"<article><h1>Title</h1>{divs}{BODY}</article>")
        == ARTICLE
    )


def test_dense_range_spans_from_start_of_density_rise_to_drop():
    lengths = [9, 0, 0, 0, 2, 80, 0, 70, 3, 0, 0, 0, 20, 0, 0, 0, 90]
    selected = [
        length
        for start, end in find_dense_ranges(lengths, 3, 0.5)
        for length in lengths[start:end]
        if length
    ]
    assert selected == [2, 80, 70, 3, 90]


def test_handles_edge_case_rows(table):
    nested_html = (
        "<div>" * 30_000
        + "<p>é😀</p>" * 30_000
        + "</span>" * 30_000
        + '<a href="' * 30_000
    )
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", nested_html),
        (3, "u", "<p>x"),
        (3, "u", "<p>x"),
    ]
    pages = table("page_id bigint, url string, html string", *rows).withColumns(
        {"text": F.lit(1), "n_chars": F.lit(1)}
    )
    assert [tuple(row) for row in extract_main_text(pages).collect()] == [
        (1, None, "", 0),
        (None, "u", "", 0),
        (2, "u", "\n".join(["é😀"] * 30_000), 89_999),
        *[(3, "u", "x", 1)] * 2,
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
