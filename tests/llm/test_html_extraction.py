"""Tests for article extraction on synthetic pages with different layouts."""

from __future__ import annotations

import html
import re

import pytest

from caseload.llm import queries
from caseload.llm.html_extraction import extract_main_text, extract_page_text
from caseload.llm.markup import parse_page
from caseload.plans.local import local_table
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, sample_folder

SENTENCE = "The river rose overnight, and the town, as always, waited for the ferry."
PARAGRAPHS = [f"{SENTENCE} {SENTENCE}", "It came", " ".join([SENTENCE] * 3)]
TEXT = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE = f"<h1>High water</h1>{TEXT}"
MENU = "<ul>" + "<li><a href='/more'>More news, every day.</a>" * 8 + "</ul>"
USER_COMMENT = "Well, I was there, and it was not like that at all. Really, it was not!"
LEGAL_NOTICE = "All rights reserved. We use cookies, as everyone does."

LAYOUTS = {
    "semantic": f"""<header><h1>The Site</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}
        <aside><p>{USER_COMMENT}</p></aside><div class=ad-slot>Buy, now!</div><form><p>{LEGAL_NOTICE}</form>
        </article><section id=comments>{f"<article><p>{USER_COMMENT * 9}</p></article>" * 9}</section>
        </main><footer><p>{LEGAL_NOTICE}</p></footer>""",
    "named boxes": f"""<div class="page has-sidebar"><div class=cookieBanner><p>{LEGAL_NOTICE}</div>
        <div class=post><h1>High water</h1><div class=entry>{TEXT}</div></div>
        <div id=sidebar><p>{USER_COMMENT * 9}</p></div></div>""",
    "meaningless names": f"""<div class=qx>{MENU}</div><div class=zk>{ARTICLE}</div>
        <div class=vb>{f"<div class=mm><p>{USER_COMMENT}</p></div>" * 12}</div>
        <div class=kk>{LEGAL_NOTICE}</div>""",
    "no names": f"<div>{MENU}</div><div>{ARTICLE}</div><div><p>{LEGAL_NOTICE}</p></div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{USER_COMMENT}<tr><td>{LEGAL_NOTICE}</table>",
    "flat": f"{MENU}{ARTICLE}<div>{LEGAL_NOTICE}</div>",
    "inside a form": f"<form><div class=nav>{MENU}</div><div>{ARTICLE}</div></form>",
    "own header": f"<article><header><h1>High water</h1><p>By Nobody</p></header>{TEXT}</article>",
    "numbered names": f"<div class=c1><p>{LEGAL_NOTICE}</div><div class=c2>{ARTICLE}</div>",
    "lead box": f"""<div class=story><h1>High water</h1><div class=lead>{PARAGRAPHS[0]}</div>
        <div class=pull>{PARAGRAPHS[1]}</div><div class=rest><p>{PARAGRAPHS[2]}</div></div>""",
    "headline outside": f"<title>High water</title><h1>High water</h1><div>{TEXT}</div>{LEGAL_NOTICE}",
    "teasers": f"<div>{ARTICLE}</div><div>{f'<article><p>{USER_COMMENT}</article>' * 5}</div>",
    "line breaks": f"{MENU}<div><h1>High water</h1>{'<br> <br/>'.join(PARAGRAPHS)}</div>",
    "long unmarked comments": f"""<title>High water | Site</title><div class=zk>{ARTICLE}<div>
        {f"<div class=mm><div>Nobody</div><p>{USER_COMMENT * 9}</p></div>" * 5}</div></div>""",
    "inline adverts": f"""<article><span class=ad>Buy, <span>now</span>, please!</span>{ARTICLE}
        <ins class=advert>Buy more.</ins> <a class=share href=/share>Share</a></article>""",
    "custom elements": f"""<main>{ARTICLE}<reader-comments><p>{USER_COMMENT * 9}</p></reader-comments>
        </main><cookie-banner><p>{LEGAL_NOTICE}</p></cookie-banner>""",
    "deep header": f"""<header><h1>The Site</h1></header><article><header><div class=wrap>
        <h1>High water</h1><p>By Nobody</p></div></header><div>{TEXT}</div></article>""",
    "named header": f"""<div class=post><div class=post-header><h1>High water</h1>By Nobody</div>
        <div class=post-body>{TEXT}</div><div class=comments-header><h3>Comments</h3></div>""",
    "site name as h1": f"""<title>High water | Site</title><div class=qx><h1><a href=/>Site</a></h1>
        <p>{USER_COMMENT}</p></div><div class=zk><h2>High water</h2>{TEXT}</div>""",
    "nested articles": f"<article>{ARTICLE}{f'<article><p>{USER_COMMENT * 9}</article>' * 3}</article>",
    "sibling articles": f"<article>{ARTICLE}</article>{f'<article><p>{USER_COMMENT * 9}</article>' * 3}",
    "live blog": "<article><h1>High water</h1>"
    + "".join(f"<article><p>{paragraph}</p></article>" for paragraph in PARAGRAPHS),
    "boxed paragraphs": "<div class=story><h1>High water</h1>"
    + "".join(f"<div class=para><p>{paragraph}</p></div>" for paragraph in PARAGRAPHS)
    + f"</div><div class=last>{LEGAL_NOTICE}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n\n") == [
        "High water",
        *PARAGRAPHS,
    ]


def test_smoothing_keeps_short_blocks_inside_article():
    short_blocks = "<h2>Facts</h2><ul><li>one<li>two</ul><table><tr><td>3<td>4</table><pre> a\n b</pre>"
    actual = extract_page_text(
        f"<div class=qx>{TEXT}{short_blocks}</div><div class=zk><h2>Other</h2></div>"
    )
    assert actual.split("\n\n") == [*PARAGRAPHS, "Facts", "one", "two", "3", "4", "a b"]


@pytest.mark.parametrize("box", ["post-header", "post-title"])
def test_headline_container_does_not_outscore_short_article(box):
    page = f"""<div class=post><div class={box}><h1>{SENTENCE}</h1></div>
        <div class=post-body><p>It came.</p></div></div><div class=kk>{LEGAL_NOTICE}</div>"""
    assert extract_page_text(page).split("\n\n") == [SENTENCE, "It came."]


def test_drops_only_hidden_elements_within_sentence():
    page = """<body class=sidebar-left>
        <p><a class=related href=/x>One</a><b hidden>no</b> two<img hidden> <my-count>3</my-count>
        <a href=/y style="display: none">no</a> and four.</p>
        <pre><span class=comment># five</span></pre>"""
    assert extract_page_text(page) == "One two 3 and four.\n\n# five"


def test_html_parsing_matches_browser_behaviour():
    page = parse_page(
        """<!DOCTYPE html><TITLE>A &amp; B</TITLE><script>var t = "</p><p>no";</script>
        <!-- <p>no -->
        <P title="a > b">un<b>broken&nbsp;&lt;i&gt; 1 < 2<br>caf&eacute; &#x41;&#66;</span></div>
        <span hidden>no <span>no</span> no</span><p>last<style>p {}"""
    )
    assert [block.text for block in page.blocks] == [
        "unbroken <i> 1 < 2 café AB",
        "last",
    ]
    assert page.properties == {"title": "A & B"}


def test_handles_empty_malformed_and_large_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>{LEGAL_NOTICE}</footer>": "",
        "just  text": "just text",
        "<div>" * 30_000 + "deep" + "</i></li>" * 30_000: "deep",
        "<p>x</p><a b='" * 20_000: "\n\n".join(["x"] * 10_000),
        f"&#{'9' * 5_000};": "\N{REPLACEMENT CHARACTER}",
        f"<p>{SENTENCE}" * 20_000: "\n\n".join([SENTENCE] * 20_000),
    }
    rows = [(page, "stale") for page in expected_by_page] * 2
    pages_df = with_conflicting_columns(
        local_table(spark, rows, "html STRING, text STRING")
    )
    assert_same_rows(
        extract_main_text(pages_df).select("text"),
        [(t,) for t in expected_by_page.values()] * 2,
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_articles_on_sample_data(spark):
    sf_dir, expected = sample_folder("sf0.01"), []
    for page in queries.read_table(spark, sf_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            re.sub("<.*?>", " ", block) for block in re.split("</?p>|</h1>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.page_articles(spark, sf_dir), expected)
