"""Distributed connected components for graphs that are too large for one machine.

Implements the alternating algorithm from Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), which converges in a roughly logarithmic number of iterations even for long chains.
The small-star step is extended to all edges in a partition, which resolves most components in one pass.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.operators.joins import skew_join
from quotehouse.sources.scratch import ScratchDir

# Pickle this module by value with task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PASSES = 200


def connected_components(edges: DataFrame, tasks: int | None = None) -> DataFrame:
    """Compute the connected components of a two-column edge list, returning ``node, parent``.

    ``parent`` is the minimum node in the component, which gets no row of its own. ``tasks`` sets the
    number of partitions; by default Spark chooses it.
    """
    endpoint_columns = edges.columns
    links_df = edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("parent"),
    )
    links_df = links_df.where(F.col("node") != F.col("parent"))
    scratch = ScratchDir(edges.sparkSession)
    for _ in range(MAX_PASSES):
        partitioned_df = _partition_by_node(links_df.distinct(), tasks)
        links_df = scratch.keep(
            partitioned_df.mapInArrow(_link_to_local_roots, links_df.schema)
        )
        if _is_star_forest(links_df):
            return links_df
        links_df = _large_star_step(links_df)
    raise RuntimeError(f"The components did not settle in {MAX_PASSES} passes")


def _partition_by_node(links_df: DataFrame, tasks: int | None) -> DataFrame:
    """Partition edges by node. Convergence requires a node's parents to end up in the same partition."""
    if tasks:
        return links_df.repartition(tasks, "node")
    # The rebalance hint also splits skewed partitions, but Spark ignores it unless AQE is enabled.
    aqe_enabled = (
        links_df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return (
        links_df.hint("rebalance", "node")
        if aqe_enabled
        else links_df.repartition("node")
    )


def _is_star_forest(links_df: DataFrame) -> bool:
    """Check that no node has multiple parents and that every parent is a root."""
    occurrences_df = links_df.select("node").union(links_df.select("parent").distinct())
    return occurrences_df.groupBy("node").count().where(F.col("count") > 1).isEmpty()


def _large_star_step(links_df: DataFrame) -> DataFrame:
    """Run the large-star step: link each node to its parent's minimum parent, if there is one."""
    min_parents_df = links_df.groupBy(F.col("node").alias("via")).agg(
        F.min("parent").alias("grandparent")
    )
    joined_df = skew_join(
        links_df.withColumnRenamed("parent", "via"), min_parents_df, ["via"], "left"
    )
    return joined_df.select("node", F.coalesce("grandparent", "via").alias("parent"))


def _link_to_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition's edges, linking each non-root node to the minimum node of its local component."""
    buffered_batches = list(batches)
    if not buffered_batches:
        return
    edges = pa.Table.from_batches(buffered_batches)
    node_ids = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    ).sort()
    src, dst = (
        pc.index_in(edges[endpoint], node_ids).to_numpy()
        for endpoint in ("node", "parent")
    )
    root = np.arange(len(node_ids))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    non_root_indices = np.flatnonzero(root != np.arange(len(node_ids)))
    yield pa.record_batch(
        [node_ids.take(non_root_indices), node_ids.take(root[non_root_indices])],
        schema=edges.schema,
    )
