"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, where elements with the same path from the root map
to the same node. A node's importance measures how much it varies across pages:

- *content*: a text block whose distribution over pages has entropy H has novelty exp(-H), and a
  node's content importance is the length-weighted mean novelty of its text;
- *presentation*: the entropy of the node's styles, where a style is a sequence of child elements.

Subtrees that are much less important than a page's main node are then pruned. Comments and ads vary
as much as articles do, and a host may have only one page, so importance is also weighted by markup
hints (see :mod:`quotehouse.llm.outlines`).

The tree is a table with one row per node, built by partial aggregation and joined back on node, so no
host has to fit in a single task. The text is shuffled once, compressed and stripped of markup.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotehouse.llm.batches import split_batches
from quotehouse.llm.frames import get_shuffle_partitions, ensure_parallelism
from quotehouse.llm.outlines import Element, Outline, digest, parse_outline
from quotehouse.llm.urls import host_and_path
from quotehouse.operators.joins import skew_join
from quotehouse.sources.scratch import materialize

# Maximum importance that varied presentation can add to a node with repeated content.
PRESENTATION_WEIGHT = 0.25

_BATCH_BYTES = 2 << 20
_ELEMENT_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "parent": pa.int64(),
        "label": pa.string(),
        "style": pa.int64(),
    }
)
_BLOCK_TYPE = pa.struct(
    {"node": pa.int64(), "digest": pa.int64(), "chars": pa.int64(), "times": pa.int64()}
)
_PAGE_FEATURES_SCHEMA = pa.schema(
    {
        "page": pa.int64(),
        "host": pa.string(),
        "elements": pa.list_(_ELEMENT_TYPE),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)


def build_site_style_tree(pages: DataFrame, markup_hints: bool = True) -> DataFrame:
    """Build each host's style tree from ``page_id, url, html``, returning one row per node.

    Output columns: ``host, node, parent`` (null for the root), ``label``, ``pages`` (number of pages
    containing the node), ``mean_chars`` (mean length of its direct text), and the ``presentation``,
    ``content`` and overall ``importance`` scores, each between 0 and 1.
    """
    return _aggregate_node_stats(
        _extract_page_features(_with_page_key(pages), markup_hints)
    )


def extract_main_text(
    pages: DataFrame, threshold: float = 0.6, markup_hints: bool = True
) -> DataFrame:
    """Extract the main text from each ``page_id, url, html`` row, returning ``page_id, url, text, n_chars``.

    ``text`` contains the retained blocks in page order, separated by two newlines, with character
    references decoded and whitespace collapsed. A subtree is pruned if its importance is below
    ``threshold`` times that of the page's main node, so a duplicated article is not treated as boilerplate.
    If ``markup_hints`` is false, only the style tree is used.

    Null or empty HTML, or a page with no main content, yields an empty string. Pages are parsed in full
    regardless of length or depth. URLs that are null or lack ``://`` are grouped under the empty host.
    Every row is returned, even with a null ``page_id``, and duplicate rows are counted separately.
    Ties for the main node go to the first one.
    """
    keyed_pages = _with_page_key(pages)
    features = _extract_page_features(keyed_pages, markup_hints)
    tree = materialize(
        _aggregate_node_stats(features)
        .where(F.col("pages") > 1)
        .select("node", "pages", "mean_chars", "importance")
    )
    page_nodes = features.select("page", F.explode("elements.node").alias("node"))
    page_stats = (
        skew_join(page_nodes, tree, ["node"])
        .groupBy("page")
        .agg(F.collect_set(F.struct(*tree.columns)).alias("nodes"))
    )

    outlines = keyed_pages.mapInArrow(
        partial(_serialize_outlines, hints=markup_hints),
        "page long, page_id long, url string, outline binary",
    )
    joined = outlines.repartition(get_shuffle_partitions(pages), "page").join(
        page_stats.hint("shuffle_hash"), "page", "left"
    )
    cleaned = joined.mapInArrow(
        partial(_remove_boilerplate, threshold=threshold),
        "page_id long, url string, text string",
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def select_main_blocks(
    outline: Outline, tree: Mapping[int, Mapping[str, float]], threshold: float
) -> list[str]:
    """Return a page's main-content text blocks, given statistics for the nodes it shares with other pages."""
    elements = outline.elements
    default_stats = {"pages": 1, "mean_chars": 0.0, "importance": 1.0}
    node_stats = [tree.get(element.node, default_stats) for element in elements]
    main_index = max(
        range(len(elements)),
        key=lambda i: _main_content_score(elements[i], node_stats[i]),
    )
    min_importance = (
        threshold * elements[main_index].weight * node_stats[main_index]["importance"]
    )

    # A node found on only a few similar pages is not boilerplate, however often those pages repeat it.
    page_fractions = [
        min(stats["pages"] / node_stats[main_index]["pages"], 1) for stats in node_stats
    ]
    margins = [
        (
            element.chars
            * (
                element.weight * (1 - (1 - stats["importance"]) * fraction)
                - min_importance
            )
            if element.weight
            else 0
        )
        for element, stats, fraction in zip(elements, node_stats, page_fractions)
    ]
    subtree_margins = margins.copy()
    contains_main = [i == main_index for i in range(len(elements))]
    for i in range(len(elements) - 1, 0, -1):
        subtree_margins[elements[i].parent] += subtree_margins[i]
        contains_main[elements[i].parent] |= contains_main[i]
    keep_mask = [True]
    for i, element in enumerate(elements[1:], 1):
        keep_mask.append(
            keep_mask[element.parent]
            and (contains_main[i] or element.in_article or subtree_margins[i] >= 0)
        )
    return [
        text
        for i, text in outline.blocks
        if keep_mask[i] and elements[i].weight and margins[i] >= 0
    ]


def _main_content_score(element: Element, stats: Mapping[str, float]) -> float:
    """Score an element as a main node candidate. An empty element uses its mean length across pages.

    Repeated text is down-weighted so that a short article outranks a long disclaimer. The weight has a
    lower bound so that an article that was crawled many times still outranks a visitor counter.
    """
    min_weight = 0.5 if element.in_article else 0.02
    return (
        (element.chars or stats["mean_chars"])
        * element.weight
        * max(stats["importance"] ** 3, min_weight)
    )


def _with_page_key(pages: DataFrame) -> DataFrame:
    """Add a hashed ``page`` key and the host. Key collisions are harmless: they only add unused node statistics."""
    typed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.col("html").cast("string"),
    )
    host, _ = host_and_path(F.col("url"))
    return ensure_parallelism(
        typed_pages.select(
            F.xxhash64("page_id", "url", "html").alias("page"),
            "page_id",
            "url",
            host,
            "html",
        )
    )


def _extract_page_features(keyed_pages: DataFrame, hints: bool) -> DataFrame:
    extract_features = partial(_extract_feature_batches, hints=hints)
    return materialize(
        keyed_pages.select("page", "host", "html").mapInArrow(
            extract_features, from_arrow_schema(_PAGE_FEATURES_SCHEMA)
        )
    )


def _aggregate_node_stats(features: DataFrame) -> DataFrame:
    node_keys = ["host", "node", "parent", "label"]
    style_counts = (
        features.select("host", F.inline("elements"))
        .groupBy(*node_keys, "style")
        .count()
    )
    style_stats = style_counts.groupBy(*node_keys).agg(
        F.sum("count").alias("pages"), _entropy("count").alias("entropy")
    )

    grouped_blocks = features.select(F.inline("blocks")).groupBy("node", "digest")
    block_stats = grouped_blocks.agg(
        F.sum("chars").alias("chars"), _entropy("times").alias("entropy")
    )
    text_stats = block_stats.groupBy("node").agg(
        F.sum("chars").alias("chars"),
        F.sum(F.col("chars") * F.exp(-F.col("entropy"))).alias("new_chars"),
    )

    # Round so that the result does not depend on the floating-point summation order across tasks.
    presentation = F.round(
        F.coalesce(F.try_divide("entropy", F.log("pages")), F.lit(0.0)), 9
    )
    content = F.round(F.coalesce(F.col("new_chars") / F.col("chars"), F.lit(1.0)), 9)
    return style_stats.join(text_stats, "node", "left").select(
        *node_keys,
        "pages",
        (F.coalesce("chars", F.lit(0)) / F.col("pages")).alias("mean_chars"),
        presentation.alias("presentation"),
        content.alias("content"),
        (1 - (1 - content) * (1 - PRESENTATION_WEIGHT * presentation)).alias(
            "importance"
        ),
    )


def _entropy(count_col: str) -> Column:
    """Return an aggregate expression for the entropy of the distribution given by a column of positive counts."""
    return F.log(F.sum(count_col)) - F.sum(F.col(count_col) * F.log(count_col)) / F.sum(
        count_col
    )


def _parse_outlines(batch: pa.RecordBatch, hints: bool) -> list[Outline]:
    return [
        parse_outline(*page, hints)
        for page in zip(batch["host"].to_pylist(), batch["html"].to_pylist())
    ]


def _extract_feature_batches(
    batches: Iterator[pa.RecordBatch], hints: bool
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html", _BATCH_BYTES):
        elements, blocks = zip(*map(_outline_features, _parse_outlines(batch, hints)))
        yield pa.record_batch(
            [batch["page"], batch["host"], elements, blocks],
            schema=_PAGE_FEATURES_SCHEMA,
        )


def _outline_features(outline: Outline) -> tuple[list[tuple], list[tuple]]:
    node_ids = [element.node for element in outline.elements]
    elements = [
        (
            element.node,
            node_ids[element.parent] if i else None,
            element.label,
            element.style,
        )
        for i, element in enumerate(outline.elements)
    ]
    block_counts = Counter(outline.blocks).items()
    return elements, [
        (node_ids[i], digest(text), count * len(text), count)
        for (i, text), count in block_counts
    ]


def _serialize_outlines(
    batches: Iterator[pa.RecordBatch], hints: bool
) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in split_batches(batches, "html", _BATCH_BYTES):
        compressed = [
            compress(json.dumps(outline, ensure_ascii=False).encode())
            for outline in _parse_outlines(batch, hints)
        ]
        yield batch.select(["page", "page_id", "url"]).append_column(
            "outline", pa.array(compressed, pa.binary())
        )


def _remove_boilerplate(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in split_batches(batches, "outline", _BATCH_BYTES):
        texts = []
        for compressed, nodes in zip(
            batch["outline"].to_pylist(), batch["nodes"].to_pylist()
        ):
            elements, blocks = json.loads(decompress(compressed))
            outline = Outline([Element(*values) for values in elements], blocks)
            texts.append(
                "\n\n".join(
                    select_main_blocks(
                        outline, {node["node"]: node for node in nodes or ()}, threshold
                    )
                )
            )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
