"""All URLs and pages in this module are synthetic test data."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from quotehouse.llm.queries import URL_RULES
from quotehouse.llm.urls import classify_urls, label_by_text
from tests.support import make_df, get_executed_plan, rows_of


def run_judge_urls(spark, labelled_urls: list[tuple], rules=()):
    pages_df = make_df(
        spark,
        [(page_id, *row) for page_id, row in enumerate(labelled_urls)],
        "page_id long, url string, bad boolean",
    )
    return classify_urls(
        pages_df.withColumns(dict.fromkeys(["host", "template"], F.lit("extra"))), rules
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://WWW.Example.COM/en/1?x=/es/": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/#top": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://x.net/es/": ("example.com", "", None, "allow"),
        "x\n://É.net/es/\n"
        + "a/" * 5000: ("É.net", "/es/\n" + "a/" * 5000, "net/es/", "block"),
        "http://internet/fr/": ("internet", "/fr/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = run_judge_urls(
        spark, [(url, None) for url in [*expected, None]], URL_RULES
    )
    assert [
        row[1:]
        for row in rows_of(
            result_df.select("page_id", "host", "path", "rule", "verdict")
        )
    ] == [
        *expected.values(),
        expected[None],
    ]
    assert not re.search("Python|Arrow|Pandas|RDD", get_executed_plan(result_df))


def test_merges_similar_branches_and_blocks_unlabelled_pages_of_bad_template(spark):
    labelled = [
        (f"http://a.org/{topic}/{n}.html", n % 10 == 0)
        for topic in ("news", "blog", "help")
        for n in range(10)
    ]
    labelled += [(f"http://a.org/ads/{n}.html", n > 0) for n in range(12)]
    labelled += [
        ("http://b.org/ads/1.html", True),
        *[(f"http://c.org/{n}", False) for n in range(60)],
    ]
    unlabelled = [
        "http://a.org/ads/77.html",
        "http://a.org/unseen/5.html",
        "http://b.org/ads/2.html",
    ]
    result_df = run_judge_urls(spark, [*((url, None) for url in unlabelled), *labelled])
    assert rows_of(
        result_df.where("page_id < 3").select(
            "page_id", "template", "labelled", "verdict"
        )
    ) == [
        (0, "/ads/{n}.html", 12, "block"),
        (1, "/*/{n}.html", 30, "allow"),
        (2, "/ads/{n}.html", 1, "allow"),
    ]


def compute_reference_templates(paths: list[tuple], prefix: str = "") -> dict[int, str]:
    """Recursively compute the URL template for each ``(page_id, segments, bad)`` tuple of a single host."""
    templates = {page_id: prefix for page_id, segments, _ in paths if not segments}
    branches = defaultdict(list)
    for page_id, segments, bad in (path for path in paths if path[1]):
        branches[segments[0]].append((page_id, segments[1:], bad))
    labels = {
        segment: [bad for *_, bad in branch if bad is not None]
        for segment, branch in branches.items()
    }
    all_labels = sum(labels.values(), [])
    children = defaultdict(list)
    for segment, branch_labels in labels.items():
        num_other = len(all_labels) - len(branch_labels)
        bad_rate = sum(all_labels) / max(len(all_labels), 1)
        z_score = 0
        if len(branch_labels) >= 5 and num_other and 0 < bad_rate < 1:
            rate_diff = (
                sum(branch_labels) / len(branch_labels)
                - (sum(all_labels) - sum(branch_labels)) / num_other
            )
            z_score = (
                rate_diff
                / (bad_rate * (1 - bad_rate) * (1 / len(branch_labels) + 1 / num_other))
                ** 0.5
            )
        children[
            segment if len(branches) == 1 or abs(z_score) > 2.58 else "*"
        ] += branches[segment]
    for child_segment, child_paths in children.items():
        templates |= compute_reference_templates(
            child_paths, f"{prefix}/{child_segment}"
        )
    return templates


def test_matches_reference_tree_with_bad_branch_at_depth_eight_and_held_out_labels(
    spark,
):
    rng, pages = random.Random(0), []
    for page_id in range(900):
        segments = [
            rng.choice(["ads", "blog", "news"]),
            *(rng.choice(["a", "ab", "abc"][n % 3]) for n in range(6)),
        ]
        segments = [*segments, rng.choice(["spam", "one", "two"]), rng.choice("xy")][
            : rng.choice([3, 9, 9, 9])
        ]
        pages.append(
            (
                f"h{page_id % 2}.org",
                segments,
                ("spam" in segments or "ads" in segments) and page_id % 2 == 0,
            )
        )
    labels = [
        None if n % 3 == 0 else bad != (rng.random() < 0.05)
        for n, (*_, bad) in enumerate(pages)
    ]
    urls = [f"http://{host}/{'/'.join(segments)}" for host, segments, _ in pages]
    actual = rows_of(
        run_judge_urls(spark, list(zip(urls, labels))).select(
            "page_id", "host", "template", "verdict"
        )
    )

    templates, labels_by_template = {}, defaultdict(list)
    for host in ("h0.org", "h1.org"):
        templates |= compute_reference_templates(
            [(n, page[1], labels[n]) for n, page in enumerate(pages) if page[0] == host]
        )
    for page_id, label in enumerate(labels):
        labels_by_template[pages[page_id][0], templates[page_id]] += (
            [] if label is None else [label]
        )
    prior = 5 * sum(filter(None, labels)) / 600
    blocked = {
        key
        for key, group in labels_by_template.items()
        if group and (sum(group) + prior) / (len(group) + 5) >= 0.5
    }
    expected = [(n, host, templates[n]) for n, (host, *_) in enumerate(pages)]
    assert actual == [
        (*row, "block" if row[1:] in blocked else "allow") for row in expected
    ]
    assert all(
        (verdict == "block") == pages[page_id][2]
        for page_id, *_, verdict in actual
        if labels[page_id] is None
    )


def test_labels_low_quality_pages_as_bad_from_full_text(spark):
    clean_html = "<title>A plain title.</title><script>x = {1: [2, 3]};</script><nav>$$$ !!!</nav>"
    texts = [
        clean_html,
        "<TITLE>BUY\nNOW</TITLE>",
        f"{clean_html}<p>win $$$ &amp; !!! 100%",
        "<p> <!-- none -->",
        None,
    ]
    pages_df = make_df(
        spark,
        [(n, "", html) for n, html in enumerate(texts)],
        "page_id long, url string, html string",
    )
    assert [bad for *_, bad in rows_of(label_by_text(pages_df))] == [
        False,
        True,
        True,
        None,
        None,
    ]
