"""Classify URLs by path template, using only built-in DataFrame functions.

A tree of path segments is built for each host. Segments that look like numbers or IDs become typed
placeholders. Then, level by level, siblings are merged into the wildcard ``*`` unless their bad-page
rate differs significantly from that of the other siblings. Each leaf is a template, which is
blocked if its smoothed bad-page rate reaches a threshold. Explicit rules take precedence.

The tree is built from counts aggregated by host and path shape, so a large host becomes many small
rows. Each iteration advances every node to the next level at which a branch stays unmerged, so the
iteration count depends on the number of such forks in a path rather than on its depth. Aggregates
are materialized before being joined back, which lets Spark split skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.sources.scratch import materialize

WILDCARD = "*"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
_NON_TEXT_PATTERN = r"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^>]*+>?|&#?\w++;|\s++"
# (pattern, placeholder) pairs for the variable parts of a path.
_PLACEHOLDER_PATTERNS = (
    (r"(?i)\b[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\b", "{id}"),
    (r"(?i)\b(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{12,}\b", "{id}"),
    (r"[0-9]+", "{n}"),
)


class Rule(NamedTuple):
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def label_by_text(
    pages: DataFrame, min_letter_share: float = 0.8, max_capital_share: float = 0.5
) -> DataFrame:
    """Derive weak labels from the full ``html`` of an unlabelled crawl, returning ``page_id, url, bad``.

    A page is bad if its text, excluding navigation and footers, is mostly uppercase or has a low ratio
    of letters to visible characters. The label is null for a page without text.
    """
    text_df = pages.select(
        "page_id", "url", F.regexp_replace("html", _NON_TEXT_PATTERN, "").alias("text")
    )
    n_letters, n_uppercase = (
        F.length(F.regexp_replace("text", pattern, ""))
        for pattern in (r"[^\p{L}\p{M}]++", r"\P{Lu}++")
    )
    is_bad = (n_letters < min_letter_share * F.length("text")) | (
        n_uppercase > max_capital_share * n_letters
    )
    return text_df.select(
        "page_id", "url", F.when(F.col("text") != "", is_bad).alias("bad")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    min_purity: float = 0.5,
    prior_weight: float = 5.0,
    z_score: float = 2.58,
    min_labelled: int = 5,
) -> DataFrame:
    """Classify each ``page_id, url, bad`` row as allowed or blocked.

    Returns ``page_id, host, path, rule, verdict, template, labelled, purity``.

    ``bad`` is true, false or null for unknown. ``purity`` is the template's bad-page rate, smoothed with
    ``prior_weight`` pseudo-counts at the global rate. A template is blocked if it has labels and its
    purity is at least ``min_purity``. A branch stays unmerged only if it has at least ``min_labelled``
    labels and its absolute two-proportion z statistic exceeds ``z_score``. The longest matching rule
    takes precedence, with ties resolved in favour of blocking.

    A null URL, or one without ``://``, gets an empty host and path. Path depth is unlimited. Duplicate
    rows are each classified and each count as a label. ``page_id`` may be null.
    """
    parsed_df = pages.select(
        "page_id", F.col("bad").cast("boolean"), *host_and_path(F.col("url"))
    )
    normalized_df = materialize(parsed_df.withColumn("shape", _shape(F.col("path"))))
    shapes_df = normalized_df.groupBy("host", "shape").agg(
        F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
    )
    segments = F.split(F.substring("shape", 2, 1 << 30), "/")
    pending_df = materialize(
        shapes_df.withColumns({"segments": segments, "template": F.lit("")})
    )
    completed_dfs = []
    n_bad, n_labelled = pending_df.agg(F.sum("bad"), F.sum("labelled")).first()
    while not completed_dfs or not pending_df.isEmpty():
        extended_df = materialize(_extend_templates(pending_df, z_score, min_labelled))
        completed_dfs.append(extended_df.where(F.size("segments") == 0))
        pending_df = extended_df.where(F.size("segments") > 0)
    shapes_df = reduce(DataFrame.unionByName, completed_dfs)

    purity = (F.sum("bad") + prior_weight * (n_bad or 0) / (n_labelled or 1)) / (
        F.sum("labelled") + prior_weight
    )
    templates_df = shapes_df.groupBy("host", "template").agg(
        F.sum("labelled").alias("labelled"), purity.alias("purity")
    )
    scored_shapes_df = shapes_df.select("host", "shape", "template").join(
        materialize(templates_df), ["host", "template"]
    )
    rule = _match_longest_rule(rules)
    is_bad_template = (F.col("labelled") > 0) & (F.col("purity") >= min_purity)
    verdict = F.coalesce(
        rule["verdict"], F.when(is_bad_template, "block").otherwise("allow")
    )
    decision_columns = rule["name"].alias("rule"), verdict.alias("verdict")
    scored_pages_df = normalized_df.drop("bad").join(
        scored_shapes_df, ["host", "shape"]
    )
    return scored_pages_df.select(
        "page_id", "host", "path", *decision_columns, "template", "labelled", "purity"
    )


def host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return F.translate(host, _UPPER, _LOWER).alias("host"), path.alias("path")


def _shape(path: Column) -> Column:
    for pattern, placeholder in _PLACEHOLDER_PATTERNS:
        path = F.regexp_replace(path, pattern, placeholder)
    return path


def _extend_templates(
    shapes_df: DataFrame, z_score: float, min_labelled: int
) -> DataFrame:
    """Move ``segments`` into each ``template``, up to and including the first level at which its node forks.

    Above that level, all of a node's paths share the same steps, so all levels can be evaluated at once. A step
    is the literal segment if it has no siblings or differs significantly from them, and the wildcard otherwise.
    """
    # Use hashed keys to avoid copying a long path into every exploded segment row.
    keyed_df = shapes_df.withColumns(
        {"node": _url_digest("host", "template"), "leaf": _url_digest("host", "shape")}
    )
    segments_df = keyed_df.select(
        "node",
        "leaf",
        "labelled",
        "bad",
        F.posexplode("segments").alias("level", "segment"),
    )
    branches_df = segments_df.groupBy("node", "level", "segment").agg(
        F.sum("labelled").alias("n"), F.sum("bad").alias("k")
    )
    level_totals_df = branches_df.groupBy("node", "level").agg(
        F.sum("n").alias("all_n"),
        F.sum("k").alias("all_k"),
        F.count("*").alias("branches"),
    )

    n, k, all_n, all_k = (
        F.col(name).cast("double") for name in ("n", "k", "all_n", "all_k")
    )
    # Test the squared z statistic of a branch against its siblings, cross-multiplied to avoid division by zero.
    is_significant = all_n * (k * all_n - all_k * n) ** 2 > z_score**2 * n * (
        all_n - n
    ) * all_k * (all_n - all_k)
    branch_stats_df = branches_df.join(materialize(level_totals_df), ["node", "level"])
    unmerged_df = materialize(
        branch_stats_df.where(
            (F.col("branches") == 1) | (is_significant & (n >= min_labelled))
        )
    )
    forks_df = materialize(
        unmerged_df.where(F.col("branches") > 1)
        .groupBy("node")
        .agg(F.min("level").alias("fork"))
    )

    step = (
        F.when(F.col("branches").isNull(), WILDCARD)
        .otherwise(F.col("segment"))
        .alias("step")
    )
    prefix_df = segments_df.join(forks_df, "node", "left").where(
        F.col("level") <= F.coalesce("fork", "level")
    )
    grouped_by_leaf = prefix_df.join(
        unmerged_df, ["node", "level", "segment"], "left"
    ).groupBy("leaf")
    steps_df = grouped_by_leaf.agg(
        F.sort_array(F.collect_list(F.struct("level", step)))["step"].alias("steps")
    )
    remaining_segments = F.slice("segments", F.size("steps") + 1, F.size("segments"))
    updated_columns = {
        "template": F.concat_ws("/", "template", "steps"),
        "segments": remaining_segments,
    }
    return (
        keyed_df.join(steps_df, "leaf")
        .withColumns(updated_columns)
        .select(*shapes_df.columns)
    )


def _url_digest(host_col: str, path_col: str) -> Column:
    return F.unhex(F.md5(F.concat(host_col, F.lit("/"), path_col)))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return a struct with the ``name`` and ``verdict`` of the longest matching rule, or null if none match."""
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is allow or block")
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict),
            reverse=True,
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
