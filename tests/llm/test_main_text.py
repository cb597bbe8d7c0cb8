"""Tests for main-text extraction on synthetic HTML pages."""

import pytest

from remitlake.llm import queries
from remitlake.llm.main_text import extract_main_text, main_text
from tests.llm.corpus import to_sorted_tuples, generate_prose
from tests.support import fuzz_samples, read_source_rows, collect_rows

A = generate_prose(1, 50)
B = generate_prose(2, 60)
C = generate_prose(3, 40)
NOISE = generate_prose(4, 300)
LINKS = "".join(f'<li><a href="/{n}">Another story, number {n}</a>' for n in range(30))

PAGES = {
    "semantic tags": (
        f"<title>T</title><header><h1>Site</h1></header><nav>{LINKS}</nav><article><h1>Title</h1><p>{A}"
        f"<aside>{NOISE}</aside><p>{B}</article><footer>{NOISE}</footer>",
        f"Title\n{A}\n{B}",
    ),
    "only links tell": (
        f"<div><ul>{LINKS}</ul></div><div><p>{A}<p>{B}</div><div>Imprint</div>",
        f"{A}\n{B}",
    ),
    "comments outweigh the article": (
        f'<div class="post"><p>Hi.</div><div id="readerComments"><article><p>{NOISE}</article></div>',
        "Hi.",
    ),
    "furniture inside": (
        f'<div><p>{A}<div class="ad-slot">{C}</div><form><p>{C}</form><ul>{LINKS}</ul><p>{B}'
        f'<span class="share">Share</span><p hidden>{C}<p style="display: none">{C}</div>',
        f"{A}\n{B}",
    ),
    "siblings": (
        f"<div><h2>Title</h2><div><p>{NOISE}<p>{A}</div><div><a href=x>More</a></div>"
        f"<div><p>{B}<p>{C}</div><p>The end.</div>",
        f"Title\n{NOISE}\n{A}\n{B}\n{C}\nThe end.",
    ),
    "sections": (
        f"<article><section><p>{NOISE}<p>{A}</section><section><h2>End</h2><ul><li>x<li>y</ul></section>",
        f"{NOISE}\n{A}\nEnd\nx\ny",
    ),
    "table layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{A}<br>\n<br>{B}<tr><td>Imprint",
        f"{A}\n{B}",
    ),
    "a form around the page": (
        f'<form><div class="has-sidebar"><h1>Title</h1><p>{A}<p>{B}<div class="sidebar">{C}</div></form>',
        f"Title\n{A}\n{B}",
    ),
    "names that only describe": (
        '<article class="has-comments tag-social"><h2 id="related-work">Related</h2><p>Hi.</article>',
        "Related\nHi.",
    ),
    "an endless reference": (f"<p>a&#{'9' * 5_000};b", "a\ufffdb"),
    "inline markup": (
        "<main><p> a&amp;b &lt;i&gt;\n <b>bo</b>ld&nbsp;&#233;<br>x <a href=y>link</a><!-- <p>no --> z",
        "a&b <i> bold é x link z",
    ),
    "scripts": (
        '<p>One.<script>s = "</p><p>no"</script><style>p {}</style> Two.',
        "One. Two.",
    ),
    "overlapping tags": (
        "<div><b><p>one</b> two</i></p></span><p>three</div></div>",
        "one two\nthree",
    ),
    "cut off in a tag": ('<article><p>One.<p>Two &amp <a href="x', "One.\nTwo &"),
    "odd declarations": ("<![if x]><![bogus[ y ]]><?php z ?><p>One.", "One."),
    "plain text": ("Only text", "Only text"),
    "a tie": ("<div><main><p>One.</main></div><div><main><p>Two.</main></div>", "One."),
    "no article": (
        f"<nav>{LINKS}</nav><div class=ad>{A}</div><article></article><footer>{B}",
        "",
    ),
    "deep nesting": ("<div><b>" * 20_000 + A, A),
    "very long": ("<article>" + f"<p>{A}" * 20_000, "\n".join([A] * 20_000)),
}


@pytest.mark.parametrize("case", PAGES)
def test_extracts_only_main_text(case):
    html, expected = PAGES[case]
    assert main_text(html) == expected


def test_normalizes_whitespace_in_malformed_html():
    samples = [html for html, _ in PAGES.values() if len(html) < 300]
    for html in fuzz_samples(samples, '<>/"&#;!-[ =\x00', count=5_000):
        assert all(
            line == " ".join(line.split()) for line in main_text(html).split("\n")
        )


def test_handles_edge_case_rows_and_column_name_collision(spark):
    rows = [(1, None, 0), (None, "", 0), (2, "<p>x", 0), (2, "<p>x", 0)]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text int")
    assert to_sorted_tuples(extract_main_text(pages).drop("html")) == to_sorted_tuples(
        [(1, ""), (None, ""), (2, "x"), (2, "x")]
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_query_keeps_paragraphs_and_removes_footers(spark, sample_lake):
    html_by_id = {
        page["page_id"]: page["html"] for page in read_source_rows(sample_lake, "pages")
    }
    articles = collect_rows(queries.page_articles(spark, sample_lake))
    assert len(articles) == len(html_by_id)
    for row in articles:
        assert row["text"].count("\n") == html_by_id[row["page_id"]].count("<p>")
        assert "©" not in row["text"] and row["n_chars"] == len(row["text"])
