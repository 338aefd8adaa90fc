"""Tests for main text extraction with site style trees. All sites and pages are synthetic."""

from __future__ import annotations

import html
import math
import re
import time
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotehouse.llm.outlines import parse_outline
from quotehouse.llm.queries import page_main_texts, read_table
from quotehouse.llm.style_tree import (
    PRESENTATION_WEIGHT,
    extract_main_text,
    select_main_blocks,
    build_site_style_tree,
)
from tests.llm.corpus import generate_text
from tests.support import make_df, rows_of, get_sample_dir

CONFLICTING_COLUMNS = ("page", "host", "node", "nodes", "text", "outline")


def make_pages_df(spark, rows: list[tuple]):
    pages_df = make_df(spark, rows, "page_id long, url string, html string")
    return pages_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    ).repartition(3)


def article(seed: int) -> list[str]:
    return [
        generate_text(seed, 4),
        "Method",
        *(generate_text(10 * seed + i, 30) for i in range(1 + seed % 4)),
    ]


def make_unmarked_page(blocks: list[str], page_number: int) -> str:
    """Build a page whose boilerplate is longer than the article and is not identified by any tag, class or link."""
    title, subtitle, *paragraphs = blocks
    promo = (
        f'<div class="k{page_number}">{generate_text(900 + page_number % 2, 8)}</div>'
        if page_number % 4
        else ""
    )
    return (
        f"<div><p>Home</p><p>Topics</p></div>{promo}"
        f"<div><div><h1>{title}</h1><h2>{subtitle}</h2><p>{'<p>'.join(paragraphs)}</div><div>Pass it on</div></div>"
        f"<div>{generate_text(999, 300)}<div>Served in {page_number} ms</div></div>"
    )


def alone(page: str | None) -> list[str]:
    return select_main_blocks(parse_outline("host", page), {}, 0.6)


@pytest.mark.parametrize("markup_hints", [True, False])
def test_entropy_alone_removes_unmarked_boilerplate(spark, markup_hints):
    seeds_by_host = {
        "big.example": [*range(1, 21), *[1] * 10],
        "small.example": [31, 32, 33],
    }
    page_specs = [
        (host, seed, page_number)
        for host, seeds in seeds_by_host.items()
        for page_number, seed in enumerate(seeds, 1)
    ]
    rows = [
        (page_id, f"http://{host}/{n}", make_unmarked_page(article(seed), n))
        for page_id, (host, seed, n) in enumerate(page_specs)
    ]
    texts = dict(
        rows_of(
            extract_main_text(
                make_pages_df(spark, rows), markup_hints=markup_hints
            ).select("page_id", "text")
        )
    )
    assert [texts[page_id] for page_id in range(30)] == [
        "\n\n".join(article(seed)) for seed in seeds_by_host["big.example"]
    ]
    assert all(
        "Home" not in texts[page_id]
        and "\n\n".join(article(page_id + 1)) in texts[page_id]
        for page_id in (30, 31, 32)
    )


def test_boilerplate_is_detected_per_host_and_duplicate_pages_keep_content(spark):
    licence = generate_text(5, 40)
    quote_html = f'<div>{generate_text(6, 40)}<div class="quote"><div>{generate_text(7, 9)}</div></div></div>'
    rows = [
        (
            n,
            "http://a.example/",
            f"<div>{generate_text(n + 20, 40)}</div><div>{licence}</div>",
        )
        for n in range(8)
    ]
    rows += [(10, "http://b.example/", rows[0][2])]
    rows += [
        (11, "http://A.example?x", quote_html),
        (12, "http://a.example", quote_html),
    ]
    rows += [
        (n, "http://copies.example/", f"<nav>Menu</nav><div>{licence}</div>")
        for n in range(20, 26)
    ]
    texts = dict(
        rows_of(extract_main_text(make_pages_df(spark, rows)).select("page_id", "text"))
    )
    assert (texts[0], texts[10]) == (
        generate_text(20, 40),
        f"{generate_text(20, 40)}\n\n{licence}",
    )
    assert (texts[11], texts[25]) == (
        f"{generate_text(6, 40)}\n\n{generate_text(7, 9)}",
        licence,
    )


def test_node_importance_matches_reference(spark):
    def entropy(counts) -> float:
        return -sum(
            count / sum(counts) * math.log(count / sum(counts)) for count in counts
        )

    rows = [
        (
            n,
            f"http://h{n % 2}/",
            make_unmarked_page(article(n % 9) + ["twice"] * (n % 3), n),
        )
        for n in range(30)
    ]
    style_counts = defaultdict(Counter)
    block_counts = defaultdict(lambda: defaultdict(Counter))
    for page_id, _, page in rows:
        outline = parse_outline(f"h{page_id % 2}", page)
        for element in outline.elements:
            style_counts[element.node][element.style] += 1
        for element_index, text in outline.blocks:
            block_counts[outline.elements[element_index].node][text][page_id] += 1

    tree = build_site_style_tree(make_pages_df(spark, rows)).collect()
    assert {row.node for row in tree} == set(style_counts) and sum(
        row.parent is None for row in tree
    ) == 2
    for row in tree:
        num_pages, sizes = style_counts[row.node].total(), {
            text: len(text) * page_counts.total()
            for text, page_counts in block_counts[row.node].items()
        }
        unique_size = sum(
            size * math.exp(-entropy(block_counts[row.node][text].values()))
            for text, size in sizes.items()
        )
        content = unique_size / sum(sizes.values()) if sizes else 1
        presentation = entropy(style_counts[row.node].values()) / math.log(num_pages)
        expected = (
            num_pages,
            content,
            presentation,
            1 - (1 - content) * (1 - PRESENTATION_WEIGHT * presentation),
        )
        assert (
            row.pages,
            row.content,
            row.presentation,
            row.importance,
        ) == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#233;\n\t c<br>d<b>e</b>f</p>x < y",
            ["a &lt; b é c def", "x < y"],
        ),
        (
            '<title>T</title><script>"</p>"</script><STYLE>p{}</STYLE><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "<ul><li>one<li>two<ul><li>three</ul></ul><table><tr><td>4<td>5</table>",
            ["one", "two", "three", "4", "5"],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1></header>Text</article>",
            ["Title", "Text"],
        ),
        (
            '<article>a<div class="ad-slot">Buy</div>b <span class="ad">Buy</span><button>Go</button>c',
            ["a", "b c"],
        ),
        (
            '<p>Text<aside>Side</aside><form><p>Mail</form><p id="cookieNotice">OK?<p hidden>no<p>End',
            ["Text", "End"],
        ),
        (
            f'<article>Short</article><div id="comments"><article>{"Long reply " * 50}</article></div>',
            ["Short"],
        ),
        (
            '<form><div class="sidebar-layout"><h1>Title</h1>Text</div></form><footer>F</footer>',
            ["Title", "Text"],
        ),
        (
            '<div><a href="/">Home</a> <a href="/b">More</a></div><div>See <a>it</a> for more</div>',
            ["See it for more"],
        ),
        ("<nav>Menu</nav><article></article><footer>Footer</footer>", []),
        (
            "</div></p>stray <b><div>inside</b> still</div><script>never closed",
            ["stray", "inside still"],
        ),
        (f"&#{'9' * 5000};&#xD800;", ["��"]),
    ],
    ids=lambda value: re.sub(r"\W+", "_", value[:30]) if isinstance(value, str) else "",
)
def test_single_page_falls_back_to_markup_heuristics(page, blocks):
    assert alone(page) == blocks


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "</a>",
        '<a b="',
        "<!--",
        "<script ",
        "<li><b>",
        "<",
        "&",
        "<p a=",
        "<i>",
    ],
)
def test_deeply_nested_or_malformed_markup_parses_in_linear_time(piece):
    start = time.process_time()
    alone(piece * 30_000)
    assert time.process_time() - start < 5


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <ul> </ul> <td> <tr> <b> </b> <br> <h1> x y".split()
        )
    )
)
def test_plain_markup_preserves_text_for_any_tag_order(tokens):
    assert re.sub(r"\s", "", "".join(alone("".join(tokens)))) == "".join(
        token for token in tokens if token in "xy"
    )


def test_edge_case_rows_each_produce_one_output_row(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "x", "<p>😀 a"),
        (4, "http://h/", f"<p>{long_text}"),
        (5, None, "<p> "),
    ]
    result_df = extract_main_text(make_pages_df(spark, [*rows, rows[2]]))
    assert rows_of(result_df) == [
        *[(None, "x", "😀 a", 3)] * 2,
        (1, None, "", 0),
        (2, "", "", 0),
        (4, "http://h/", long_text, len(long_text)),
        (5, None, "", 0),
    ]


def test_main_text_of_sample_pages_matches_article_text(spark):
    def extract_article_text(page: str) -> str:
        inner_html = (
            re.search(r"(?s)<article>(.*)</article>", page)[1]
            .replace("<br>", " ")
            .replace("<b>", "")
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split(r"</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    sample_dir = get_sample_dir("sf0.01")
    expected = {
        row.page_id: extract_article_text(row.html)
        for row in read_table(spark, sample_dir, "pages").collect()
    }
    assert {
        row.page_id: row.text for row in page_main_texts(spark, sample_dir).collect()
    } == expected
