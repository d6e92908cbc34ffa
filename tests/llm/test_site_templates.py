"""All pages in this file are synthetic test data."""

from __future__ import annotations

import html
import re

import pyarrow as pa
import pytest

from tests.llm.support import (
    clashes_survive,
    prose,
    records,
    table,
    with_conflicting_columns,
)
from wardlight.llm import queries
from wardlight.llm.html_blocks import parse_blocks
from wardlight.llm.site_templates import extract_main_text
from wardlight.session import setting

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def pages(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(PAGE_SCHEMA.names, row)) for row in rows], PAGE_SCHEMA
        )
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a &amp;\n b&#233;&nbsp;<b>c</b>d<br>e<p>f &lt;p&gt;",
            ["a & bé cd e", "f <p>"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->text",
            ["text"],
        ),
        ("<div>a<p>b</p>c</div></div></span><ul><li>d<li>e</ul>", list("abcde")),
        ("<table><tr><td>a<td>b<tr><td><p>c</table><h2>d</h3>e", list("abcde")),
        ("<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form>", ["a"]),
        (
            "<p>x</p><article><header><h1>t</h1></header><p>a</p><footer>f</footer>",
            ["t", "a"],
        ),
        (
            "<main><p>a</p><div id='userComments'><article><p>long remark</p></article></div>",
            ["a"],
        ),
        (
            "<article><h1>t</h1>a<article>remark</article></article><article>teaser",
            ["t", "a"],
        ),
        (
            "<form><h1>t</h1><p>a long text</p><div class='cookie-bar'>c</div>",
            ["t", "a long text"],
        ),
        (
            "<div class='has-sidebar'><h2 id='social-life'>t</h2><p hidden>h<p>a",
            ["t", "a"],
        ),
        (
            "<p>a <span class=ad>b</span><pre><span class=comment># c</span></pre>",
            ["a", "# c"],
        ),
        (
            "<div><a href=1>one</a> <a href=2>two</a></div><p>see <a href=3>it</a>",
            ["see it"],
        ),
        ("<p>a<noscript><p>n</p></noscript>b<svg/>c<![x]>", ["abc"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=lambda value: value[:30] if isinstance(value, str) else "",
)
def test_extracts_content_blocks_using_only_markup(markup, blocks):
    assert [
        text for text, *_, is_boilerplate in parse_blocks(markup) if not is_boilerplate
    ] == blocks


def test_removes_repeated_subtrees_without_markup_hints(spark):
    def render_page(n: int, body: list[str]) -> str:
        paragraphs = "".join(f"<p>{line}</p>" for line in body)
        return (
            f"<div><div>Welcome to us</div><div class=x1>Offer {n % 6}</div></div>"
            f"<div class=y>{paragraphs}</div>All rights reserved"
        )

    bodies = {n: [prose(12, n), *["A saying."] * (n % 5 == 0)] for n in range(2_400)}
    rows = [
        (n, f"https://u@Big.example:80/{n}", render_page(n, body))
        for n, body in bodies.items()
    ]
    expected = {n: "\n".join(body) for n, body in bodies.items()}
    full_text = "Welcome to us\nOffer 0\nSame.\nAll rights reserved"
    for n, url in enumerate(
        [None, "", *[f"//copies.example/{n}" for n in range(6)]], 5_000
    ):
        rows.append((n, url, render_page(0, ["Same."])))
        expected[n] = full_text
    for n in range(6_000, 6_010):
        lines = [f"Story {n}", *["Often said."] * (n % 2), "Yes", str(n)]
        inner_html = (
            "".join(f"<p>{line}</p>" for line in lines[:-2])
            + f"<table><td>Yes<td>{n}</table>"
        )
        rows.append(
            (n, f"news.example/{n}", f"<article>{inner_html}<p>Follow us</p></article>")
        )
        expected[n] = "\n".join(lines)
    rows += [(7_000, "http://big.example", None), (None, None, ""), rows[0]]
    rows.append((7_001, "http://long.example", "<p>word</p>" * 30_000))
    expected |= {7_000: "", None: "", 7_001: "\n".join(["word"] * 30_000)}

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        actual = records(
            extract_main_text(with_conflicting_columns(pages(spark, rows)))
        )
    assert len(actual) == len(rows) and all(map(clashes_survive, actual))
    assert {row["page_id"]: row["text"] for row in actual} == expected
    assert all(row["n_marked_blocks"] == 0 for row in actual)


def extract_single_host_texts(spark, html_pages: list[str]) -> list[str]:
    rows = [
        (n, f"http://plain.example/{n}", markup) for n, markup in enumerate(html_pages)
    ]
    return [
        row.text
        for row in extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize("copies", [2, 6])
def test_preserves_articles_republished_with_different_dates(spark, copies):
    template = (
        "<h1>{}</h1><p>{}</p><blockquote>{}</blockquote><pre>{}</pre><div>{}</div>"
    )
    articles = [
        [
            f"Story {n}",
            *[prose(20, 3 * n + part) for part in range(3)],
            f"Day {n}.{copy}",
        ]
        for n in range(10)
        for copy in range(copies)
    ]
    actual = extract_single_host_texts(
        spark, [template.format(*lines) for lines in articles]
    )
    assert actual == ["\n".join(lines) for lines in articles]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_preserves_rare_blocks_in_rotating_ad_slot(spark, broadcast_limit):
    rare_blocks = {0: "A correction.", 1: "Said twice.", 2: "Said twice."}
    slot_texts = [rare_blocks.get(n, f"Offer {n % 6}") for n in range(60)]
    html_pages = [
        f"<div class=x>{text}</div><p>{prose(20, n)}</p>"
        for n, text in enumerate(slot_texts)
    ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        actual = extract_single_host_texts(spark, html_pages)
    assert actual == [
        "\n".join(filter(None, [rare_blocks.get(n), prose(20, n)])) for n in range(60)
    ]


def test_empty_table(spark):
    assert extract_main_text(pages(spark, [])).collect() == []


def test_query_returns_full_article_text(spark, large_dir):
    rows_by_id = {
        row["page_id"]: row for row in records(queries.page_texts(spark, large_dir))
    }
    for page in table(large_dir, "pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = [
            re.sub("<[^>]*>", " ", part) for part in re.split("</?(?:p|h1)>", article)
        ]
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        row = rows_by_id.pop(page["page_id"])
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            text,
            len(text),
        )
    assert not rows_by_id
