"""Tests for main-text extraction on synthetic page layouts and malformed HTML."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.llm.main_text import extract_main_text, extract_page_text
from tallymill.llm.queries import page_main_text
from tallymill.sources.tables import create_small_dataframe
from tests.llm.corpus import get_executed_plan, generate_prose, read_table_rows

ONE = generate_prose(1, 80)
TWO = generate_prose(2, 50)
NOISE = generate_prose(3, 10)
ARTICLE_HTML = f"<p>{ONE}</p><p>{TWO}</p>"
LINKS_HTML = "<ul>" + f"<li><a href='/x'>{NOISE}</a>" * 12 + "</ul>"
FILLER_HTML = f"<p>{generate_prose(4, 300)}</p>"

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article><h1>Title"
    f"</h1>{ARTICLE_HTML}<footer>{NOISE}</footer></article><aside>{FILLER_HTML}</aside></main>",
    "unnamed divisions": f"<div>{LINKS_HTML}</div><div><div><h1>Title</h1>{ARTICLE_HTML}</div></div>"
    f"<div>{NOISE}</div>",
    "like divisions side by side": f"<div><p>{NOISE}</p></div><div><h1>Title</h1>{ARTICLE_HTML}</div>"
    f"<div><p>{NOISE}</p></div>",
    "meaningless classes": f"<div class=a><p>{NOISE}</p></div><div class=b><h2>Title</h2>{ARTICLE_HTML}"
    f"</div><div class=c><h3>More</h3>{LINKS_HTML}</div>",
    "title above the body": f"<div class=post><h1>Title</h1><div class=body>{ARTICLE_HTML}</div></div>",
    "table": f"<table><tr><td class=l>{LINKS_HTML}<td class=m><h1>Title</h1>{ARTICLE_HTML}<tr><td>{NOISE}",
    "longer comments": f"<div id=story><h1>Title</h1>{ARTICLE_HTML}</div><div id=readerComments>{FILLER_HTML}",
    "unmarked comments": f"<div class=k><h1>Title</h1>{ARTICLE_HTML}</div><div class=q><p>{ONE}</div>",
    "title on its own": f"<div class=k><h1>Title</h1></div><div class=q>{ARTICLE_HTML}</div>",
    "body after the article": f"<article><h1>Title</h1></article><div class=body>{ARTICLE_HTML}</div>"
    f"<div class=q><p>{NOISE}</div>",
    "unmarked advert in the article": f"<article><h1>Title</h1><p>{ONE}</p><div class=x>{NOISE}"
    f"</div><p>{TWO}</p></article>",
    "unmarked comment in the article": f"<article><h1>Title</h1><div class=k>{ARTICLE_HTML}</div>"
    f"<div class=q><h3>Said</h3><p>{NOISE}</p></div></article>",
    "long text after the article": f"<article><h1>Title</h1>{ARTICLE_HTML}</article><div>{FILLER_HTML}</div>",
    "comments as articles": f"<article><h1>Title</h1>{ARTICLE_HTML}<section><article>{FILLER_HTML}</article>"
    "</section></article>",
    "furniture in the article": f"<article><header><h1>Title</h1><p>By someone</p></header><p>{ONE}"
    f"<div class='ad-slot'>{NOISE}</div><p>{TWO}<span class=share>Share</span></p>{LINKS_HTML}"
    f"<form><label>Mail</label><button>Go</button></form></article>",
    "unseen parts": f"<title>No</title><style>p{{}}</style><h1>Title</h1><script>'</p>x'</script>"
    f"<!-- <p>no</p> -->{ARTICLE_HTML}<p hidden>no</p><p style='display: none'>no</p>"
    "<noscript><p>no</p></noscript>",
    "remarks on the layout": f"<div class='page has-sidebar'><h1>Title</h1>{ARTICLE_HTML}</div>",
    "page in a form": f"<form><div><article><h1>Title</h1>{ARTICLE_HTML}</article></div></form>",
    "marked wrapper": f"<site-root class=sidebar-left><div class=a><h1 id=share>Title</h1>{ARTICLE_HTML}"
    f"</div><div class=sidebar><p>{NOISE}</div></site-root><footer>{NOISE}</footer>",
    "unclosed menu": f"<nav>{LINKS_HTML}<div class=a><h1>Title</h1>{ARTICLE_HTML}</div>",
    "line breaks only": f"<div class=x>{LINKS_HTML}</div><div class=y>Title<br>{ONE}<br><br>{TWO}</div>",
    "sections": f"<div><section><h2>Title</h2><p>{ONE}</section><section><p>{TWO}</section></div>"
    f"<div role=contentinfo>{NOISE}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(layout):
    assert (
        extract_page_text(f"<html><body>{LAYOUTS[layout]}</body></html>")
        == f"Title {ONE} {TWO}"
    )


def test_preserves_lists_quotes_tables_and_links_in_main_content():
    blocks_html = "<ul><li>a<li>b</ul><blockquote><p>c</blockquote><table><td>d<td>e</table><pre>f\n g"
    page = f"<div><p>{ONE} <a href=x>see</a></p>{blocks_html}</pre></div>"
    assert extract_page_text(page) == f"{ONE} see a b c d e f g"


def test_preserves_short_blocks_in_article():
    page = (
        f"<article><h1>Title</h1><div class=a>lead</div><div class=b><div class=c>{ARTICLE_HTML}</div>"
        "<p>end</p></div><div class=d><pre>code</pre></div><section><p>note</section></article>"
    )
    assert extract_page_text(page) == f"Title lead {ONE} {TWO} end code note"


def test_merges_stub_article_with_much_longer_body():
    body = generate_prose("body", 3000)
    page = f"<article><h1>Title</h1><p>Lead.</p></article><div class=body>{body}</div>"
    assert extract_page_text(page) == f"Title Lead. {body}"


def test_handles_html_entities_whitespace_and_inline_tags():
    page = "<article><p> a&amp;amp;b &lt;p&gt;\n\t&#x1F600; un<b>brok</b>en <p><b>x<br><p>1 < 2"
    assert extract_page_text(page) == "a&amp;b <p> 😀 unbroken x 1 < 2"


def test_prefers_short_article_and_returns_empty_for_boilerplate_only():
    page_template = (
        f"<nav>{LINKS_HTML}</nav><div class=ad>{ONE}</div>{{}}<footer>{TWO}</footer>"
    )
    assert (
        extract_page_text(
            page_template.format(f"<div>{ONE}</div><article><h1>Hi</h1></article>")
        )
        == "Hi"
    )
    assert extract_page_text(page_template.format("<article></article>")) == ""


def test_handles_deep_nesting_and_unmatched_end_tags():
    assert extract_page_text("<div><b>" * 20_000 + "</i>" * 20_000 + "deep") == "deep"


HTML_FRAGMENTS = "<p> </p> <li> <td> <tr> <div </div> <a> <b> <svg> </svg> <article> <script>".split()
HTML_FRAGMENTS += [*"<![ <!-- --> <? &# & ' > x <br/> <h1>".split(), " ", "9" * 5000]


@settings(deadline=None, max_examples=400, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_without_shuffle(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>x"),
        (None, "<p>x"),
        (3, ARTICLE_HTML * 3000),
    ]
    pages = create_small_dataframe(
        spark, rows, "page_id bigint, html string"
    ).withColumn("text", F.lit("old"))
    extracted_df = extract_main_text(pages, keep=["page_id", "text"])
    assert "Exchange" not in get_executed_plan(extracted_df)
    long_text = " ".join([ONE, TWO] * 3000)
    assert extracted_df.collect() == [
        (1, ""),
        (2, ""),
        (None, "x"),
        (None, "x"),
        (3, long_text),
    ]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_query_extracts_article_element_from_each_sample_page(spark, larger_sample):
    expected = []
    for page in read_table_rows(larger_sample, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(page_main_text(spark, larger_sample).collect()) == sorted(expected)
