from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from quotehouse.llm.frames import with_exclusive_prefix_sum
from quotehouse.llm.sharding import kd_tree_shards, levels_needed
from tests.support import make_df, rows_of

SCHEMA = "doc_id long, size long, year double, source string"


def test_shards_are_balanced_and_range_partitioned_despite_skew_and_edge_cases(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.randint(1, 50), rng.random(), rng.choice(["hot", "hot", "x", "y"]))
        for n in range(600)
    ]
    rows += [
        (700, None, None, None),
        (701, -3, math.nan, ""),
        (702, 9, math.inf, "x"),
        (None, 5, 0.5, "x"),
        rows[0],
    ]
    df = make_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["node", "weight", "row", "slot"], F.lit("extra"))
    )
    total_size = sum(max(size or 0, 0) for _, size, *_ in rows)

    result = kd_tree_shards(
        df, ["year", "source"], math.ceil(total_size / 4)
    ).toPandas()
    assert len(result) == len(rows) and set(result["node"]) == {"extra"}
    shards = dict(
        list(result.sort_values("doc_id", na_position="first").groupby("shard"))
    )
    assert list(shards) == [0, 1, 2, 3]
    for shard in shards.values():
        assert abs(shard["size"].clip(0).sum() - total_size / 4) <= 50
        assert sorted(shard["slot"]) == list(range(len(shard)))
        assert shard.drop_duplicates("doc_id")["slot"].is_monotonic_increasing
    # The first split is on year, which leaves source as the widest dimension in both halves.
    assert (
        result["year"][result["shard"] < 2].max()
        <= result["year"][result["shard"] >= 2].min()
    )
    assert set(shards[0]["source"].dropna()) | set(shards[2]["source"].dropna()) <= {
        "",
        "hot",
        "x",
    }


def test_matches_recursive_reference_with_one_oversized_row(spark):
    def compute_spread(partition: list[tuple], axis: int) -> float:
        return max(row[axis] for row in partition) - min(row[axis] for row in partition)

    def assign_shards(partition: list[tuple], node: int, levels: int) -> list[tuple]:
        if not levels or not partition:
            return [(row[0], node, slot) for slot, row in enumerate(sorted(partition))]
        axis = max(
            (2, 3),
            key=lambda axis: compute_spread(partition, axis)
            / compute_spread(rows, axis),
        )
        halves = ([], [])
        prefix_size = 0
        for row in sorted(partition, key=lambda row: (row[axis], row[0])):
            halves[
                2 * prefix_size + row[1] > sum(size for _, size, *_ in partition)
            ].append(row)
            prefix_size += row[1]
        return assign_shards(halves[0], 2 * node, levels - 1) + assign_shards(
            halves[1], 2 * node + 1, levels - 1
        )

    rng = random.Random(1)
    rows = [
        (n, rng.randint(1, 50) if n else 9000, rng.gauss(), float(rng.randint(0, 9)))
        for n in range(300)
    ]
    result_df = kd_tree_shards(
        make_df(spark, rows, "doc_id long, size long, x double, y double"),
        ["x", "y"],
        2500,
    )
    assert rows_of(result_df.select("doc_id", "shard", "slot")) == sorted(
        assign_shards(rows, 0, 3)
    )


def test_levels_needed_to_reach_target_size():
    assert [levels_needed(total, 10) for total in (0, 10, 11, 20, 21, 80, 81)] == [
        0,
        0,
        1,
        1,
        2,
        3,
        4,
    ]


def test_prefix_sum_carries_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(300).withColumn("odd", F.col("id") % 2)
    actual = rows_of(
        with_exclusive_prefix_sum(df, ["odd"], ["id"], F.col("id"), "before").select(
            "id", "before"
        )
    )
    assert actual == [(n, sum(range(n % 2, n, 2))) for n in range(300)]
