"""Tests for main-text extraction from HTML. The pages here are synthetic."""

import re
from html import unescape

import pytest

from firstlook.llm import queries
from firstlook.llm.extraction import extract_main_text, extract_page_text
from tests.llm.texts import generate_text
from tests.support.compare import assert_same_rows, get_physical_plan

FIRST, SECOND, OTHER = (generate_text(seed, 60) for seed in (1, 2, 3))
LINKS = "<ul>" + '<li><a href="/x">Some link</a>' * 3 + "</ul>"

HTML_PAGES = {
    "semantic markup": (
        f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><div id="cookieBar">{OTHER}</div>
        <main><article><header><h1>Title</h1><p>By someone</p></header><p>{FIRST}
        <div class="ad-slot">{OTHER}</div><p>Short.<aside>{OTHER}</aside><p>{SECOND}</p>
        <form><p>{OTHER}</p></form><footer>Tags</footer></article><p>{OTHER}</p>
        <section class="comments"><article><p>{OTHER}</p></article></section></main>""",
        ["Title", FIRST, "Short.", SECOND],
    ),
    "no hints at all": (
        f"""<div>Welcome</div><div>{LINKS}</div><div><h2>Title</h2></div><div><p>{FIRST}<p>Short.
        <p>{SECOND}<p>The end.</div><div>Log in</div><div>{LINKS}</div><div>Between links</div>
        <div>{LINKS}</div><div>{"Keyword " * 30}</div><div>&copy; Someone</div>""",
        ["Title", FIRST, "Short.", SECOND, "The end."],
    ),
    "class names that say nothing": (
        f"""<div class="a1"><p>{OTHER}</div><div class="b2">{LINKS}</div><div class="c3">
        <h1>Title</h1><div class="d4">{FIRST}</div><div class="d4">The end.</div></div>
        <div class="e5">{f'<div class="f6"><b>Ana</b><p>{OTHER}</div>' * 4}</div>""",
        ["Title", FIRST, "The end."],
    ),
    "classes that only sound like furniture": (
        f"""<div class="site-header"><h1>Site</h1></div><div class="post comments-open">
        <div class="post-header"><h1>Title</h1></div><p>{FIRST}</div>""",
        ["Title", FIRST],
    ),
    "a form around the whole page": (
        f"""<form id="page"><div class="menu">{LINKS}</div><div><h1>Title</h1><p>{FIRST}
        <div class="ad">{OTHER}</div><p>The end.</div><div id="comments">{OTHER}</div></form>""",
        ["Title", FIRST, "The end."],
    ),
    "a wrapper named after the sidebar": (
        f"""<header><h1>Site</h1></header><div class="content-sidebar-wrap"><article><h1>Title</h1>
        <p>Brief.</article><div class="sidebar"><p>{OTHER}</div></div>""",
        ["Title", "Brief."],
    ),
    "a titled notice beside a short article": (
        f'<div class="notice"><h1>Notice</h1><p>{OTHER}</div><article><p>Brief.</article>',
        ["Brief."],
    ),
    "a title and an advert but no article": (
        f'<div class="masthead"><h1>Site</h1></div><div class="ad"><p>{OTHER}</div>',
        [],
    ),
    "comments as articles": (
        f"""<article><h1>Title</h1><p>{FIRST}</p><article><p>{OTHER}</article></article>
        <article><h3>Ana</h3><p>{OTHER}</article>""",
        ["Title", FIRST],
    ),
    "teasers beside the text": (
        f'<body class="sidebar"><div class="has-sidebar"><p>{FIRST}</div><article>Teaser</article>',
        [FIRST],
    ),
    "references and white space": (
        "<ARTICLE><p title='a>b'> A&amp;B&nbsp;&#233;&#x1F3E0; <b>bo</b>ld\n\t1 < 2<br>same"
        "<br> <br>next &lt;p&gt;<!-- <p>no --><script>'</p>'</script><span hidden>no</span>",
        ["A&B é\U0001f3e0 bold 1 < 2 same", "next <p>"],
    ),
    "short article among links": (
        f"<article>{LINKS}<p>Brief.</p>{LINKS}<div>More:</div>{LINKS}</article>",
        ["Brief."],
    ),
    "plain text": ("Just a few words", ["Just a few words"]),
    "only furniture": (
        f"<title>Page</title><nav>{LINKS}</nav><footer>{OTHER}</footer>",
        [],
    ),
    "cut off": (f"<article></div></span><p>{FIRST}<script>var x = '<p>", [FIRST]),
}


@pytest.mark.parametrize(("html", "blocks"), HTML_PAGES.values(), ids=HTML_PAGES)
def test_extracts_main_text(html, blocks):
    assert extract_page_text(html) == "\n".join(blocks)


@pytest.mark.parametrize(
    "junk", ["<div>", "<", "<a b='", "<!--", "</p>", "<b><p>", '<a b="c']
)
def test_parses_large_malformed_html_in_one_pass(junk):
    assert (
        extract_page_text(f"<article><p>{FIRST}</p></article>" + junk * 50_000) == FIRST
    )


def test_handles_edge_case_rows(table, clashing):
    schema = "page_id bigint, url string, html string, text int"
    rows = [
        (None, None, None, 0),
        (1, "u", "", 0),
        (1, "u", "", 0),
        (2, "v", "<p>é" * 50_000, 0),
    ]
    extracted = extract_main_text(clashing(table(schema, rows)))
    long_row = (2, "v", "\n".join("é" * 50_000), 99_999)
    assert_same_rows(
        extracted, [(None, None, "", 0), (1, "u", "", 0), (1, "u", "", 0), long_row]
    )
    assert "Exchange" not in get_physical_plan(extracted)
    assert extract_main_text(table(schema, [])).isEmpty()


def test_extracts_articles_from_sample_pages(spark, data_dirs, sample):
    expected = []
    for page in sample("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, data_dirs["sample"]), expected)
