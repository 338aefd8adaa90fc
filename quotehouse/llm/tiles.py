"""Search a sharded index in (shard, query block) tiles, so task size does not grow with the index or query count."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.batches import split_by_group
from quotehouse.sources.scratch import materialize

# Takes all rows of a shard and returns a function that runs a batch of queries against it.
ShardOpener = Callable[[pa.RecordBatch], Callable[[pa.RecordBatch], pa.RecordBatch]]

_MAX_TASKS = 100_000


def search_in_tiles(
    shards: DataFrame,
    queries: DataFrame,
    open_shard: ShardOpener,
    schema: str,
    queries_per_block: int,
) -> DataFrame:
    """Run each query against the rows of ``shards`` with the same ``shard`` ID, returning rows of ``schema``.

    Each shard's queries are hash-partitioned into blocks of about ``queries_per_block``, and the shard is
    replicated to every block. A task loads one shard at a time and streams the block's queries against it.
    ``queries`` is read twice, and shards with no queries are skipped.
    """
    blocks_per_shard = queries.groupBy("shard").agg(
        F.ceil(F.count("*") / queries_per_block).alias("blocks")
    )
    block_counts = materialize(blocks_per_shard)
    n_tiles = block_counts.agg(F.sum("blocks")).first()[0] or 1
    shard_struct, query_struct = (
        F.struct(*(name for name in df.columns if name != "shard"))
        for df in (shards, queries)
    )
    replicated_shards = shards.join(block_counts, "shard").select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        shard_struct.alias("stored"),
    )
    bucketed_queries = queries.join(block_counts, "shard").select(
        "shard",
        F.pmod(F.xxhash64(query_struct), "blocks").alias("block"),
        query_struct.alias("query"),
    )
    combined = replicated_shards.unionByName(bucketed_queries, allowMissingColumns=True)
    tiled = combined.select(
        F.xxhash64("shard", "block").alias("tile"), "stored", "query"
    )
    n_partitions = min(2 * n_tiles, _MAX_TASKS)
    sorted_tiles = tiled.repartition(n_partitions, "tile").sortWithinPartitions(
        "tile", F.col("stored").isNull()
    )
    return sorted_tiles.mapInArrow(
        partial(_search_tiles, open_shard=open_shard), schema
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], open_shard: ShardOpener
) -> Iterator[pa.RecordBatch]:
    for _, tile_batches in groupby(split_by_group(batches, "tile"), itemgetter(0)):
        shard_batches, search_fn = [], None
        for _, batch in tile_batches:
            n_shard_rows = len(batch) - batch["stored"].null_count
            if n_shard_rows:
                shard_batches.append(
                    pa.RecordBatch.from_struct_array(batch["stored"][:n_shard_rows])
                )
            if shard_batches and n_shard_rows < len(batch):
                search_fn = search_fn or open_shard(pa.concat_batches(shard_batches))
                yield search_fn(
                    pa.RecordBatch.from_struct_array(batch["query"][n_shard_rows:])
                )
