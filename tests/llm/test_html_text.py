"""Tests for extracting the main text from HTML. All pages are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmart.llm.html_text import extract_main_text, page_text
from tests.helpers import collect_sorted_rows, create_df

FIRST_PARAGRAPH = "The river rose, slow at first, and by noon the fields, the road and the mill were gone."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said, but the harvest, or most of it, will not be brought in."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = "".join(
    f'<a href="/{n}">A long headline, with commas, no. {n}</a> ' for n in range(9)
)
COMMENTS_HTML = (
    "<p>Well, well, well, I never, ever, saw that coming, did you, neighbour?</p>" * 20
)
HTML_FRAGMENTS = '< > </ <p> </p> <a <li> <td> <br> <![ <!-- " = & x </div>'.split()


@pytest.mark.parametrize(
    "markup",
    [
        f"<nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>Small print, lots of it</footer>",
        f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>Imprint</div>",
        f'<div class="post">{ARTICLE_HTML}</div><section id="readerComments">{COMMENTS_HTML}</section>',
        f'<article><p>{FIRST_PARAGRAPH}<div class="ad-slot">Buy, buy, buy</div><p>{SECOND_PARAGRAPH}</article>',
        f'<div><div class="part"><p>{FIRST_PARAGRAPH}</div><aside>Hi</aside><div class="part">{SECOND_PARAGRAPH}</div>',
        f'<body class="sidebar-left"><form><main>{ARTICLE_HTML}</main></form><form>Sign up, now</form>',
        f"<table><tr><td>{LINKS_HTML}<td>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
        f'<div role="dialog">{COMMENTS_HTML}</div><div>{ARTICLE_HTML}<p hidden>Unseen<ul>{LINKS_HTML}</ul></div>',
        f'<script>if (a<b) x("</p>")</script><!-- <p>old</p> --><div title="a>b">{ARTICLE_HTML}<p class="',
    ],
)
def test_extracts_main_text_across_layouts(markup):
    assert page_text(markup) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_preserves_all_article_blocks_in_order():
    markup = f"""<header><h1>The site</h1></header>
        <article><header><h1> A &amp;amp;\n B </h1></header>
        <section>{ARTICLE_HTML}</section><h2 id="related-work">Ok</h2><ul><li>1 &lt; 2<li>un<b>bold</b>ed
        </ul><p><a href="/">Only a link</a><p><b>caf&eacute;<br>&#x1F642;</article>"""
    blocks = [
        "A &amp; B",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "Ok",
        "1 < 2",
        "unbolded",
        "Only a link",
        "café 🙂",
    ]
    assert page_text(markup).split("\n") == blocks


def test_parses_long_and_deeply_nested_pages_without_truncation():
    assert page_text("<div>" * 20_000 + ARTICLE_HTML * 5_000).count("\n") == 9_999
    assert page_text(f"<p>{FIRST_PARAGRAPH}&#{'9' * 5_000};") == f"{FIRST_PARAGRAPH}�"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_non_empty_blocks(fragments):
    text = page_text("".join(fragments))
    assert not text or all(
        block and block == block.strip() for block in text.split("\n")
    )


def test_returns_text_for_every_edge_case_row(spark):
    schema = "page_id bigint, html string, text string, n_chars string"
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav>Home</nav>"),
        (None, "<p>🙂"),
        (None, "<p>🙂"),
    ]
    pages = create_df(spark, [(*row, "old", "old") for row in rows], schema)
    actual = collect_sorted_rows(extract_main_text(pages))
    assert actual == [
        (1, "", 0),
        (2, "", 0),
        (3, "", 0),
        (None, "🙂", 1),
        (None, "🙂", 1),
    ]
    assert extract_main_text(create_df(spark, [], schema)).collect() == []
