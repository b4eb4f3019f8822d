"""Tests for main text extraction, using synthetic HTML pages."""

import pytest
from hypothesis import given, settings, strategies

from pricebook.llm.html_blocks import parse_blocks
from pricebook.llm.main_text import extract_main_text
from tests.llm.corpus import LONG_TEXT, documents
from tests.llm.layouts import LAYOUTS, render_page
from tests.support.tables import read_rows, collect_rows

PROSE = " ".join(
    [
        "The harvest was early this year, and most of the growers in the valley were glad of it."
    ]
    * 3
)
MEDIUM = "It is one of the few places in which the old presses are still at work today."
KEYWORDS = " ".join(["merlot shiraz riesling discount"] * 5)
MENU = '<ul><li><a href="/">Home</a><li><a href="/shop">Shop</a></ul>'
HEAD = ["Harvest", "By a writer", "3 May", MEDIUM, "The old press"]
HEAD_BOX = f"<div><h1>{HEAD[0]}</h1><p>{'<p>'.join(HEAD[1:])}</div>"

CASES = {
    "null": (None, []),
    "empty": ("", []),
    "only a menu": (MENU, []),
    "marked": (
        f"<head><title>Site</title><script>let end = '</p>';</script></head><header><h1>Site</h1></header>{MENU}"
        f"<div>{PROSE}</div><article><header><h1>Harvest</h1><p>By a writer</p></header><p>Short.</p>"
        f'<div class="inline-ad">{PROSE}</div><p>Also short.</p><aside>{PROSE}</aside><p>{KEYWORDS}</p>'
        f'<form><p>{PROSE}</p></form><section id="readerComments"><article><p>{PROSE}</article></section></article>',
        ["Harvest", "Short.", "Also short.", KEYWORDS],
    ),
    "unmarked": (
        f"{MENU}<p>Sign in</p><h1>Harvest</h1><p>Monday</p><p>{PROSE}</p><p>Yes.</p><p>{PROSE}</p><p>So.</p>"
        f"<p>{MEDIUM}</p><p>Print</p><p>{KEYWORDS}</p><p>{MEDIUM}</p>{MENU}",
        ["Harvest", "Monday", PROSE, "Yes.", PROSE, "So.", MEDIUM],
    ),
    "short siblings": (
        f'<div class="has-sidebar"><p>First.<p>{PROSE}<p>Last.<div>Print</div></div><div class="cookie">{PROSE}</div>',
        ["First.", PROSE, "Last."],
    ),
    "a teaser is not the article": (
        f'<div><p>{PROSE}</p></div><article><h2><a href="/next">Next</a></h2><p>Read on.</p></article>',
        [PROSE],
    ),
    "a form around it all": (
        '<form><p>Search<main><article class="tag-social"><p>Short.',
        ["Short."],
    ),
    "a head in its own box": (
        f"{MENU}<div><h1>Harvest</h1><p>{MEDIUM}</div><div><p>{PROSE}<p>Yes.</div><div><p>{PROSE}</div>",
        ["Harvest", MEDIUM, PROSE, "Yes."],
    ),
    "a head of four blocks": (
        f"{HEAD_BOX}<div><p>{PROSE}<p>{PROSE}</div>",
        [*HEAD, PROSE, PROSE],
    ),
    "a body of one paragraph": (
        f"<div><h1>Harvest</h1><p>By a writer</div><div><p>{PROSE}</div>{MENU}",
        ["Harvest", "By a writer", PROSE],
    ),
    "a wrapper around each paragraph": (
        f"{HEAD_BOX}<div><p>{MEDIUM}</div><div><p>{PROSE}</div><h2>Later</h2><div><p>{PROSE}</div>",
        [*HEAD, MEDIUM, PROSE, "Later", PROSE],
    ),
    "an article some way behind its head": (
        f"{HEAD_BOX}<p>Print</p><article><h2>Early</h2><p>{PROSE}</article>",
        [*HEAD, "Early", PROSE],
    ),
    "a headline above the article": (
        f"<main><h1>Harvest</h1><article><p>{PROSE}<p>Yes.</article></main><p>{PROSE}",
        ["Harvest", PROSE, "Yes."],
    ),
    "split by an advert": (
        f'<div class="part"><h1>Harvest</h1><p>{PROSE}</div><p>Buy</p><div class="part"><p>Last.</div><p>{MEDIUM}',
        ["Harvest", PROSE, "Last."],
    ),
    "only the site has a heading": (
        f"<div><h1>Site</h1><p>Our motto</div><div>Sign in</div>{MENU}<div><p>{PROSE}<p>{KEYWORDS}</div>",
        [PROSE, KEYWORDS],
    ),
    "the site's header inside a wrapper": (
        f'<title>Harvest - Site</title><div><div class="header"><h1>Site</h1></div><div><p>{PROSE}<p>Yes.</div></div>',
        [PROSE, "Yes."],
    ),
    "the site comes first in the title": (
        f"<title>Site: Harvest</title><div><div><h1>Site</h1>Our motto</div><div><h2>Harvest</h2><p>{MEDIUM}</div>End",
        ["Harvest", MEDIUM],
    ),
    "several headings of top rank": (
        f"<div><h1>Spring</h1><p>First.<h1>Autumn</h1><p>{PROSE}</div><div>{PROSE}</div>",
        ["Spring", "First.", "Autumn", PROSE],
    ),
    "a thread without a headline": (
        f"{MENU}<div><p>{PROSE}<p>Yes.</div><ul>{f'<li><div>A reader</div><p>{PROSE}' * 2}</ul>",
        [PROSE, "Yes."],
    ),
    "only a header": (f"<header><h1>Site</h1><p>{MEDIUM}</header>", []),
    "steps are no thread": (
        f"<div><h1>Harvest</h1><p>First.<ol>{f'<li><p>Step<p>{MEDIUM}' * 2}</ol><p>Last.</div>",
        ["Harvest", "First.", "Step", MEDIUM, "Step", MEDIUM, "Last."],
    ),
    "a section on comments is no thread": (
        f'<div><h1>Style</h1><p>First.<h4><a href="#c">2 comments</a></h4><h2>Comments</h2><p>{MEDIUM}<h2>Names</h2>'
        "<p>Last.</div>",
        ["Style", "First.", "Comments", MEDIUM, "Names", "Last."],
    ),
    "nothing long": (f"{MENU}<p>{MEDIUM}</p>{MENU}", [MEDIUM]),
    "inline markup": (
        "<main><p>\n Ros&eacute;&nbsp;&amp;amp; <b>wh</b>ite&#33;<br>&#x1F377; <!-- note --><i hidden>no</i>"
        '<span class="ad">buy</span><a href="/x">link</a> 1 < 2',
        ["Rosé &amp; white! \U0001f377 link 1 < 2"],
    ),
    "broken": (
        "</div><![odd[ x ]]><article><p><b>One<br><p>Two</span></article><footer>End",
        ["One", "Two"],
    ),
    "deep and long": (
        "<article>" + "<div>" * 5_000 + LONG_TEXT + "<p>x" * 5_000,
        [LONG_TEXT] + ["x"] * 5_000,
    ),
}
PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def extracted(spark):
    pages = documents(
        spark, [(None, name, html) for name, (html, _) in CASES.items()], PAGE_SCHEMA
    )
    return {
        row["url"]: row["paragraphs"] for row in collect_rows(extract_main_text(pages))
    }


@pytest.mark.parametrize("name", CASES)
def test_extracts_article_without_boilerplate(extracted, name):
    assert extracted[name] == CASES[name][1]


def test_extracts_articles_without_semantic_markup(spark, sample_dir):
    texts = (
        row["text"]
        for row in read_rows(sample_dir, "documents")
        if row["text"] and row["text"].strip()
    )
    articles = [
        [" ".join(line.split()) for line in text.split("\n") if line.strip()]
        for text in texts
    ]
    articles = [[article[0][:60].strip(), *article] for article in articles]
    rows = [
        (page_id, name, render_page(name, article[0], article[1:]))
        for page_id, article in enumerate(articles)
        for name in LAYOUTS
    ]
    extracted = collect_rows(extract_main_text(documents(spark, rows, PAGE_SCHEMA)))

    assert len(extracted) == len(rows)
    assert [
        (row["url"], row["page_id"])
        for row in extracted
        if row["paragraphs"] != articles[row["page_id"]]
    ] == []


TAGS = "a article br div form h1 h2 header li main nav p section td title tr".split()
HTML_FRAGMENTS = [
    "Comments",
    "Name",
    " ",
    PROSE,
    '<div class="x">',
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    strategies.lists(strategies.sampled_from(HTML_FRAGMENTS), min_size=10, max_size=80)
)
def test_parses_any_tag_order_into_trimmed_blocks(fragments):
    assert all(
        text == " ".join(text.split()) != ""
        for text, *_ in parse_blocks("".join(fragments), set())
    )


def test_supports_custom_stop_words(spark):
    pages = documents(
        spark, [(1, None, f"<p>{KEYWORDS}</p><p>{PROSE}</p>")] * 2, PAGE_SCHEMA
    )
    expected = {"page_id": 1, "url": None, "paragraphs": [KEYWORDS]}
    assert (
        collect_rows(extract_main_text(pages, stop_words=["merlot"])) == [expected] * 2
    )


def test_handles_empty_input(spark):
    assert extract_main_text(documents(spark, [], PAGE_SCHEMA)).isEmpty()
