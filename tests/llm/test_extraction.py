"""Tests for main-text extraction, using synthetic pages with known article text."""

import pytest

from roadbeat.llm.extraction import extract_main_text, learn_host_paths
from roadbeat.llm.html_blocks import Page
from tests.llm.made_up import to_multiset

SCHEMA = "page_id bigint, url string, html string"
HTML_TEMPLATE = """<!DOCTYPE html><html><head><title>A <b>site</title>
<style>p {{ margin: 0 }}</style></head>
<body class="has-sidebar"><header><h1>The site</h1></header><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies.</div>
<div class="page with-sidebar"><div class="story-{number} odd">{article}
    <div class="ad">Buy this.</div><script>let end = "</p>"</script>
    <ul><li><a href="/1">Next</a><li><a href="/2">Last</a><li><a href="/3">All</a></ul>
    <section id="comments"><article><p>{comment}</p></article></section>
    <form><label>Your name</label><input></form></div>
<div class="box">{teaser}</div><aside>More stories</aside></div><footer>&copy; Us</footer>"""


def make_pages(spark, rows):
    pages = spark.createDataFrame(rows, SCHEMA)
    return pages.selectExpr("*", "1 AS host", "2 AS paths", "3 AS text")


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;&#233;&lt;p&gt;<p><i>e<br>f",
            ["a bc d &é<p>", "e", "f"],
        ),
        (
            "<P TITLE='>'>1 < 2<!-- <p>no --></P><p hidden>no</p>x<a href='cut",
            ["1 < 2", "x"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></div></div>d", ["a", "b", "c", "d"]),
        (
            "<article><header><h1>Title</h1></header>a<span class=ad>no</span>b",
            ["Title", "ab"],
        ),
        (
            "<form><div class='sidebar-left'><main>kept</main></div></form><form>no",
            ["kept"],
        ),
        (
            "<div role=navigation>no</div><svg/>a<div style='display: none'>no</div><script>x",
            ["a"],
        ),
        ("<b><nav>no</b> no</nav>a", ["a"]),
        ("<div class='lead download'>kept</div>", ["kept"]),
    ],
)
def test_parses_html_into_text_blocks(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


@pytest.mark.parametrize("session", ["spark", "large_cluster"])
def test_learned_host_paths_override_per_page_heuristic(request, session):
    def make_page_row(page_id: int, url: str, n_sentences: int) -> tuple:
        paragraph = " ".join(["Words of the story."] * n_sentences)
        article = f"<h2>Story {page_id}</h2><p>{paragraph}<p>See <a href='/x'>this</a>."
        fields = {"teaser": "A teaser. " * 20, "comment": "I disagree. " * 200}
        markup = HTML_TEMPLATE.format(number=page_id, article=article, **fields)
        return page_id, url, markup, f"Story {page_id}\n{paragraph}\nSee this."

    rows = [
        make_page_row(page_id, f"https://news.example/{page_id}", 30)
        for page_id in range(9)
    ]
    rows.append(make_page_row(9, "HTTP://www.News.example:80/short", 1))
    rows.append(
        (
            *make_page_row(10, "https://alone.example/", 1)[:3],
            ("A teaser. " * 20).strip(),
        )
    )
    rows += [
        (11, "//news.example/", "<article>Other layout</article>Legal", "Other layout")
    ] * 3
    pages = make_pages(request.getfixturevalue(session), [row[:3] for row in rows])
    assert learn_host_paths(pages).collect() == [
        ("news.example", ["body div.page div.story-#", "body article"])
    ]
    assert to_multiset(extract_main_text(pages), "page_id", "text") == to_multiset(
        (r[0], r[3]) for r in rows
    )


def test_handles_empty_malformed_and_large_pages(spark):
    rows = [
        (None, None, None, ""),
        (1, "not a url", "", ""),
        (2, "http://a.example", "<nav>Only a menu</nav>", ""),
        (3, None, "No markup", "No markup"),
        (4, "http://b.example", "<div>" * 5000 + "Deep", "Deep"),
        (
            5,
            "http://c.example",
            "<article>" + "<p>Long" * 50_000,
            "\n".join(["Long"] * 50_000),
        ),
    ]
    result = extract_main_text(make_pages(spark, [row[:3] for row in rows]))
    assert to_multiset(result, "page_id", "url", "text") == to_multiset(
        (*row[:2], row[3]) for row in rows
    )
