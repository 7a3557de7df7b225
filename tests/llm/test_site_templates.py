"""Tests for main text extraction on pages with known articles. All sites and pages are synthetic."""

from __future__ import annotations

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quire.llm import queries
from quire.llm.html_tree import parse_html, iter_text_blocks
from quire.llm.main_content import find_article
from quire.llm.site_templates import extract_main_text
from tests.llm.corpora import LONG_TEXT, prose, with_conflicting_columns
from tests.support import assert_same_rows

A = prose("first paragraph")
B = prose("second paragraph")
HTML_FRAGMENTS = "<p> </p> <li> <td> </div> <div> <b> </b> <h1> <main> <nav> <a < > ' \" = x <!--".split()
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/n>News</a></ul>"


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


def blocks(page: str) -> list[str]:
    return list(iter_text_blocks(find_article(parse_html(page))))


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a&amp;b &lt;i&gt;&#233;&#x41;\n\t c</p>", ["a&b <i>éA c"]),
        (
            "<P>in<b>line</B> 1 < 2<br>next<p>open<div>div</div>tail",
            ["inline 1 < 2", "next", "open", "div", "tail"],
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script><!-- <p>c -->x",
            ["x"],
        ),
        ('<p title="a > b">x<span hidden>y</span><p>z<script>never closed', ["x", "z"]),
        ("<b><p>one</b> block</p>", ["one block"]),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul>",
            list("abcde"),
        ),
        ("<nav>only a menu</nav><footer>and a footer</footer>", []),
    ],
)
def test_parses_markup_into_text_blocks(page, expected):
    assert blocks(page) == expected


@pytest.mark.parametrize(
    "page",
    [
        f"""<header><h1>Site</h1></header><article><header><h1>T</h1></header><p>{A}
            <div class="inlineAd">Buy</div><p>{B}</p>{NAV_LINKS_HTML}<footer>Tags</footer></article>
            <section id="comments"><article><p>{prose(1, 300)}</article></section>""",
        f"""<form><div class="has-sidebar"><h1>T</h1><p>{A}<p>{B}</div>
            <div role="dialog">Cookies?</div></form><form>Your e-mail <input></form>""",
        f"""<div class=x1>{NAV_LINKS_HTML}</div><div class=x2><div class=x3><h1>T</h1><div class=x4>
            <div>{A}</div><div>{B}</div></div></div><div class=x5><div><b>Kim</b><p>Nice.
            </div></div></div><div class=x6>Offer of the day</div>""",
        f"<main><div><h1>T</h1><p>{A}<p>{B}</div><div id=k><div><p>Nice.</div></div></main>",
        f"<form><h2>T</h2><p>{A}<p>{B}<div class=sidebar>More</div></form>",
        f"<table><tr><td>{NAV_LINKS_HTML}<td><h1>T</h1><p>{A}<p>{B}<tr><td>Small print</table>",
        f"<div>{NAV_LINKS_HTML}</div><div><h1>T</h1>{A}<br><br>{B}</div><div>Small print</div>",
        f"<div><section><h2>T</h2><p>{A}</section><section><p>{B}</section></div><div><p>Ad</div>",
    ],
)
def test_finds_article_in_different_layouts(page):
    assert blocks(page) == ["T", A, B]


@pytest.mark.parametrize(
    "page",
    [
        f"""<article><h2 id="binary-search">T</h2><section id="discussion">{A}</section>
            <section id="related-work">{B}</section><div class="x comments">Hi</div></article>""",
        f'<article><h1>T</h1><div class="elementor-widget-container"><p>{A}<p>{B}</div></article>',
        f"""<article><table><tr class="header"><th>T<tr><td>{A}</table>
            <pre><span class="token comment">{B}</span></pre></article>""",
        f'<article><p><a title="the hidden cost" data-x=\'class="ad"\'>T</a><p>{A}<p>{B}</article>',
        f"""<article><div><header><h1>T</h1></header></div>
            <section><header><h2>{A}</h2></header>{B}</section></article>""",
        f"<a href=#c>Skip</a><form><article><h2>T</h2><p>{A}<p>{B}</article></form>",
        f"<div class=widget><article><h1>T</h1><blockquote>{A}<footer>{B}</div><p>{prose(1, 300)}",
        f"<article><p>T<p>{A}<p>{B}</article><article><p>U<p>{A}<p>{B}</article>",
    ],
)
def test_keeps_article_content_with_boilerplate_like_names(page):
    assert blocks(page) == ["T", A, B]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_arbitrary_malformed_html(fragments):
    assert all(block == block.strip() != "" for block in blocks("".join(fragments)))


def test_handles_deep_nesting():
    assert blocks("<div><b>" * 20_000 + "deep") == ["deep"]


def test_removes_repeated_blocks_per_host(spark):
    promo = "<div><b>Support us</b> today</div>"
    quote = "<p>A much quoted line.</p>"

    def make_page(seed, *extra_html):
        return f"<article><h1>{seed}</h1>{''.join(extra_html)}<p>{prose(seed)}</p></article>"

    urls = ["https://one.example/a", "http://ONE.example:80/b", "//kim@one.example?c"]
    rows = [
        (n, urls[n % 3], make_page(n, promo, quote * (n < 4), "<p>Print this.</p>"))
        for n in range(9)
    ]
    rows += [(9, "https://two.example/", make_page(9, promo))]
    rows += [
        (n, f"https://mirror.example/{n}", make_page("same", promo))
        for n in range(10, 17)
    ]

    result = extract_main_text(pages(spark, rows)).drop("url")

    quote_text = "A much quoted line.\n"
    expected = [(n, f"{n}\n{quote_text * (n < 4)}{prose(n)}", 2) for n in range(9)]
    expected += [(9, f"9\nSupport us today\n{prose(9)}", 0)]
    expected += [
        (n, f"same\nSupport us today\n{prose('same')}", 0) for n in range(10, 17)
    ]
    assert_same_rows(result, expected)


def test_sites_without_semantic_markup_match_reference_block_counts(spark):
    rng, sites = random.Random(0), {}
    for host, size in {"a.example": 2, "b.example": 9, "c.example": 40}.items():
        block_rates = {
            prose((host, rate), 5): rate for rate in (0.1, 0.2, 0.3, 0.4, 0.6, 1)
        }
        for n in range(size):
            parts = [text for text, rate in block_rates.items() if rng.random() < rate]
            parts += [prose((host, n, part)) for part in range(3)]
            sites[host, n] = rng.sample(parts, len(parts))
    rows = [
        (n, f"//{host}", "<div>" + "</div><div>".join(p))
        for (host, n), p in sites.items()
    ]

    result = extract_main_text(pages(spark, rows)).drop("template_subtrees")

    counts = Counter(
        (host, part) for (host, _), parts in sites.items() for part in parts
    )
    thresholds = {
        host: max(3, 0.3 * size) for host, size in Counter(h for h, _ in sites).items()
    }
    expected = [
        (
            n,
            f"//{host}",
            "\n".join(part for part in parts if counts[host, part] < thresholds[host]),
        )
        for (host, n), parts in sites.items()
    ]
    assert_same_rows(result, expected)


def test_detects_rotating_block_from_pages_where_it_is_outside_the_article(spark):
    offer = f"<div><p>{prose('offer', 20)}</p></div>"
    texts = ["Short.", *map(prose, range(39))]
    rows = [
        (n, "//one.example", f"<div id=a><p>{t}</div>{offer * (n < 5)}")
        for n, t in enumerate(texts)
    ]
    assert_same_rows(
        extract_main_text(pages(spark, rows)).select("page_id", "text"),
        enumerate(texts),
    )


def test_decodes_character_references_of_any_length():
    page = f"<p>&#{'0' * 5_000}65; &#{'9' * 5_000}; &#x{'f' * 5_000}; &#{'0' * 5_000};"
    assert blocks(page) == ["A \ufffd \ufffd \ufffd"]


def test_extracts_article_text_from_sample_pages(spark, data_root):
    expected = []
    for page_id, url, page in spark.read.parquet(
        f"{data_root}/sf0.01/pages.parquet"
    ).collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        lines = [
            " ".join(html.unescape(part).split())
            for part in re.split(r"</?\w+>", article)
        ]
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    result = queries.page_text(spark, f"{data_root}/sf0.01")
    assert_same_rows(result.select("page_id", "url", "text", "n_chars"), expected)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "//a", None),
        (2, "//a", ""),
        (None, None, "x"),
        (3, "no url", "y"),
        (3, "no url", "y"),
    ]
    rows.append((4, "//a", LONG_TEXT))
    result = extract_main_text(with_conflicting_columns(pages(spark, rows)))
    assert_same_rows(result, [(n, url, page or "", 0) for n, url, page in rows])


def test_handles_empty_input(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
