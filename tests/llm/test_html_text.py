"""Main text of pages: on pages the tree has not seen, and on broken markup. All pages are invented."""

from __future__ import annotations

import re

import pytest
from html import unescape

from streamtally.llm.html_text import blocks_of, extract_text, main_text
from streamtally.llm.labelled_pages import PAGES

LONG = "A paragraph of ordinary prose that goes on for a while, with commas and a proper end, as articles have them."


@pytest.mark.parametrize(("html", "want"), [
    (f"<header>Site name and a claim</header><article><header><h1>Title</h1></header><p>{LONG}</p><p>Ok.</p></article>", f"Title\n{LONG}\nOk."),
    (f"<article><p>a&nbsp;&amp;\n\t b<br>c &lt;i&gt; <b>d</b>e &eacute;&#x41;&#66; &copy</p><aside>{LONG}</aside></article>", "a & b c <i> de éAB ©"),
    (f"<main><p>{LONG}<p>Two</main><div class='comment-list'><p>{LONG}</p></div>", f"{LONG}\nTwo"),
    (f"<nav><a href='x'>Menu</a></nav><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p><footer>{LONG}</footer>", f"{LONG}\n{LONG}\n{LONG}"),
    ("<article><script>if (a</b) { '<p>no</p>' }</script><style>p {}</style><!-- <p>no</p> --><p>yes</p><form>Send <button>go</button></form></article>", "yes"),
    (f"<article class='post social-policy'><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></article>", f"Title\n{LONG}\n{LONG}"),
    (f"<nav><a href='/'>Home</a></nav><article id='search-engines'><p>{LONG}</p></article>", LONG),
    (f"<div class='page has-sidebar'><div class='menu'><a href='/'>Home</a></div><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></div>", f"Title\n{LONG}\n{LONG}"),
    (f"<div class='page has-sidebar'><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div><div class='ad'>Cheap boots</div>", f"{LONG}\n{LONG}\n{LONG}"),
    (f"<main><h1>Title</h1><ul>{'<li><a href=x>A chapter</a></li>' * 5}</ul><p>{LONG}</p><p>{LONG}</p></main>", f"Title\n{LONG}\n{LONG}"),
    (f"<article><p>{LONG}</p></article><div class='replies'>{f'<p>{LONG}</p>' * 9}</div>", LONG),
    ("<article><p>cut off &am", "cut off &am"),
    ("", ""), ("<br></p></div>", ""), ("<nav>" + "<a href=x>one</a> " * 50, ""),
])
def test_main_text(html, want):
    assert main_text(html) == want


def test_tree_learns_its_labelled_pages():
    blocks = [(text, marked, page) for page in PAGES for text, _, _, marked in blocks_of(page)]
    wrong = [text for text, marked, page in blocks if (text in main_text(page).split("\n")) != marked]
    assert len(wrong) <= 0.05 * len(blocks)


def test_articles_of_the_page_table(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    html = {r.page_id: r.html or "" for r in pages.collect()}
    for row in extract_text(pages, carry=("url",)).collect():
        article = re.search(r"<article>(.*?)(</article>|$)", html[row.id], re.S)
        assert row.text.split() == unescape(re.sub(r"<[^>]*>", " ", article[1])).split() and row.n_chars == len(row.text)


def test_odd_rows(spark):
    rows = [(1, None, "u"), (None, f"<article>{LONG}", None), (1, f"<article>{'<div>' * 3000}{LONG}", "v")]
    frame = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = sorted(((r.id or 0), r.text, r.n_chars) for r in extract_text(frame).collect())
    assert got == [(0, LONG, len(LONG)), (1, "", 0), (1, LONG, len(LONG))]
    assert extract_text(frame.limit(0)).count() == 0
