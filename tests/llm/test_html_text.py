"""Tests for HTML main-text extraction. The pages below are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_by_id
from tillcast.llm import queries
from tillcast.llm.html_text import main_text

FIRST_PARAGRAPH = (
    "The river rose in the night and by morning it had covered all of the lower fields. "
    * 3
).strip()
SECOND_PARAGRAPH = (
    "It was the third flood of the year, and the farmers are now asking for a wall to be built. "
    * 3
).strip()
COMMENT = (
    "I have lived here for a long time and I think that this is the worst that it has ever been for us. "
    * 3
)
COOKIE_NOTICE = "We use cookies to improve your visit, and by staying on this site you agree to all of the terms that we set."
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
ARTICLE_HTML = f"<h1>Floods again</h1><p>{FIRST_PARAGRAPH}</p><p>No one was hurt.</p><h2>What next</h2><p>{SECOND_PARAGRAPH}</p><p>More soon.</p>"
EXPECTED = f"Floods again\n\n{FIRST_PARAGRAPH}\n\nNo one was hurt.\n\nWhat next\n\n{SECOND_PARAGRAPH}\n\nMore soon."
FUZZ_TOKENS = [
    *"<>&#;/![]-x \0",
    "<p>",
    "</p>",
    "<a href>",
    "<article>",
    "&#xD800;",
    "&#" + "9" * 5000,
]

LAYOUTS = {
    "semantic": f"""<header><h1>The Daily Site</h1></header><nav>{LINKS}</nav><div>We use cookies.</div>
        <main><article>{ARTICLE_HTML}<aside>{COMMENT}</aside><footer>Filed under weather</footer></article>
        <section id="comments"><article><p>{COMMENT}</p></article></section></main><footer>{COMMENT}</footer>""",
    "classes": f"""<body class="has-sidebar"><div class="cookieNotice">{COMMENT}</div>
        <div class="entry-content">{ARTICLE_HTML}<div class="ad-slot">Buy boots</div></div>
        <div id="sidebar"><p>{COMMENT}</p></div><form><label>Your name</label><input></form>""",
    "no hints": f"""<div>The Daily Site</div><ul>{LINKS}</ul><div>{ARTICLE_HTML}</div><ul>{LINKS}</ul>
        <div>Copyright 2024</div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td>Contact us</table>",
    "wrapped": f'<form><nav>{LINKS}</nav><div class="sidebar-layout">{ARTICLE_HTML}</div></form>',
    "link list": f"<article>{ARTICLE_HTML}<h3>Read also</h3><ul>{LINKS}</ul></article>",
    "within main": f'<main><p>{COMMENT}</p><article class="tag-social">{ARTICLE_HTML}</article><p>{COMMENT}</p></main>',
    "title above": f"<nav>{LINKS}</nav>"
    + ARTICLE_HTML.replace("</h1>", '</h1><div class="article__body">'),
    "teaser": f"<div>{ARTICLE_HTML}</div><ul>{LINKS}</ul><article><p>Other news</p></article>",
    "next story": f"<article>{ARTICLE_HTML}</article><article><h2>Other news</h2><p>{COMMENT}</p></article>",
    "plain notice": f"<div><p>{COOKIE_NOTICE}</p></div><div>{ARTICLE_HTML}</div><div><p>{COOKIE_NOTICE} {COOKIE_NOTICE}</p></div>",
    "plain comments": f"<div>{ARTICLE_HTML}</div><div><h3>2 Comments</h3><h4>Jo</h4><p>{COMMENT}</p></div>",
    "comments inside": f"<article>{ARTICLE_HTML}<h2>Kommentare (1)</h2><p>{COMMENT}</p><h2>Leave a reply</h2></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="content-with-sidebar"><article>{}</article></div>',
        "<form>{}</form>",
        '<div id="menu"><main>{}',
    ],
)
def test_extracts_wrapped_article_without_h1(wrapper):
    assert (
        main_text(
            f"<nav>{LINKS}</nav>" + wrapper.format(ARTICLE_HTML.replace("h1>", "h2>"))
        )
        == EXPECTED
    )


def test_keeps_article_text_about_cookies_and_comments():
    page = f"<div><h1>Syntax</h1><p>{FIRST_PARAGRAPH}<h2>Comments</h2><p>{SECOND_PARAGRAPH}<h2>Cookies</h2><p>{FIRST_PARAGRAPH}<p>{COOKIE_NOTICE}</div>"
    assert main_text(page).split("\n\n") == [
        "Syntax",
        FIRST_PARAGRAPH,
        "Comments",
        SECOND_PARAGRAPH,
        "Cookies",
        FIRST_PARAGRAPH,
        COOKIE_NOTICE,
    ]


def test_returns_empty_text_for_standalone_cookie_notice_or_form():
    assert (
        main_text(f"<div>{COOKIE_NOTICE}</div>")
        == main_text("<form><h2>Sign in</h2><p>Your name<input></form>")
        == ""
    )


def test_handles_entities_whitespace_and_malformed_markup():
    page = """<title>Tab</title><script>var end = "</p>";</script>
        <article><header><h1><a href="/">A &amp;amp; B</a></h1></header>
        <p><b>un<i>clo</i>sed\n\t &lt;p&gt;&nbsp;&#233;&#x1F600;<br>same<br> <br>next<!-- no -->
        <p hidden>gone<p>$$$ | ###<style>p {}</style><![junk]><ul><li>one<li>two"""
    assert main_text(page).split("\n\n") == [
        "A &amp; B",
        "unclosed <p> é😀 same",
        "next",
        "$$$ | ###",
        "one",
        "two",
    ]


def test_ids_and_classes_in_headings_and_code_do_not_mark_boilerplate():
    page = '<article><h2 id="related-work">Related work</h2><pre>x = 1 <span class="comment"># one</span></pre>'
    assert main_text(page) == "Related work\n\nx = 1 # one"


def test_handles_missing_articles_and_very_large_pages():
    assert (
        main_text("")
        == main_text(f"<nav>{LINKS}</nav><article></article><footer>{COMMENT}</footer>")
        == ""
    )
    assert main_text(
        "<div>" * 20_000 + f"<p>{FIRST_PARAGRAPH}" * 5_000 + "</span>" * 20_000
    ) == "\n\n".join([FIRST_PARAGRAPH] * 5_000)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FUZZ_TOKENS)))
def test_fuzzed_markup_does_not_raise(tokens):
    assert isinstance(main_text("".join(tokens)).encode(), bytes)


def test_page_texts_returns_full_article_text(spark, data_dir):
    actual = collect_by_id(queries.page_texts(spark, data_dir), "page_id")
    for page in spark.read.parquet(f"{data_dir}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
            for part in article.split("<p>")
        )
        text = "\n\n".join(filter(None, blocks))
        assert tuple(actual[page.page_id]) == (page.page_id, page.url, text, len(text))
