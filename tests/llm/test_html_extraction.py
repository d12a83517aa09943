"""Tests for HTML text extraction. All pages and reader comments are synthetic."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from playlake.llm import queries
from playlake.llm.html_extraction import extract_main_text, extract_article_text
from playlake.session import create_local_df

FIRST_PARAGRAPH = "The harbour, once busy, has been quiet since the ferry stopped, and the town is looking for new work."
SECOND_PARAGRAPH = "Fishers, traders and teachers met on Monday, argued for hours, and agreed on a plan for the old quay."
COMMENT_TEXT = (
    "Well, I think, as ever, that this is wrong, late, and badly written, so there. "
    * 8
)
ARTICLE_HTML = (
    f"<h1>Quay</h1><p>{FIRST_PARAGRAPH}</p><p>No.</p><p>{SECOND_PARAGRAPH}</p>"
)
LINKS_HTML = "".join(
    f"<li><a href='/{n}'>Another story, with a long title, number {n}</a>"
    for n in range(30)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{COMMENT_TEXT}</footer>",
        f"<div class=top><ul>{LINKS_HTML}</ul></div><div class=x>{ARTICLE_HTML}</div><div class=y>Copyright</div>",
        f"<div id=cookieNotice>{COMMENT_TEXT}</div><main>{ARTICLE_HTML}<section id=comments><p>{COMMENT_TEXT}</section></main>",
        f"<form><div class='with-sidebar'><main>{ARTICLE_HTML}</main><aside>{COMMENT_TEXT}</aside></div></form>",
        f"<form><div>{ARTICLE_HTML}</div></form>",
        f"<div class=header><h1>Site</h1></div><div class=sidebar-left>{ARTICLE_HTML}</div>",
        f"<div>{ARTICLE_HTML}<div class='ad-slot'>Buy</div><form>Name <input></form><ul>{LINKS_HTML}</ul><p hidden>x</div>",
        f"<div>{ARTICLE_HTML}</div><div class=comments><article><p>{COMMENT_TEXT}</article></div>",
        f"<article><header><h1>Quay</h1><p>By us</header><div><p>{FIRST_PARAGRAPH}<p>No.<p>{SECOND_PARAGRAPH}</div></article>",
        f"<div><h1>Quay</h1><div class=part><p>{FIRST_PARAGRAPH}</div><div class=part>No.</div><div class=part>{SECOND_PARAGRAPH}</div>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Copyright</table>",
        f"<title>T</title><style>p{{}}</style><script>var t='</p><p>x';</script><!-- <p>x --><![x]>{ARTICLE_HTML}",
    ],
)
def test_extracts_article_across_page_layouts(page):
    assert (
        extract_article_text(page) == f"Quay {FIRST_PARAGRAPH} No. {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a&amp;lt;b\n\t&#x1F600;&nbsp;&eacute; </p>", "a&lt;b \U0001f600 é"),
        (
            "<p>un<b>broken<br>next<p>see <a href=x>this</a>.</i></div>",
            "unbroken next see this.",
        ),
        (
            "<article><pre><span class=comment># kept</span></pre>1 < 2</article>",
            "# kept 1 < 2",
        ),
        ("<nav>only a menu</nav>", ""),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};",
            "A\N{REPLACEMENT CHARACTER}",
            id="long references",
        ),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
    ],
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_article_text(page) == text


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row[0]: row[1:] for row in queries.page_texts(spark, sample_dir).collect()
    } == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (None,),
        ("",),
        ("<p>\U0001f600",),
        ("<p>\U0001f600",),
        ("<p>word, word</p>" * 50_000,),
    ]
    pages = create_local_df(spark, rows, "html string").withColumns(
        {"text": lit(1), "n_chars": lit("mine")}
    )
    assert [
        row.n_chars for row in extract_main_text(pages).select("n_chars").collect()
    ] == [0, 0, 1, 1, 549_999]
    assert extract_main_text(pages.limit(0)).collect() == []
