"""Tests that operators which split large groups across tasks match their single-task equivalents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotehouse.operators import numbering, selection
from quotehouse.operators.components import connected_components
from quotehouse.operators.joins import skew_join
from tests.support import assert_results_equal, make_df, rows_of


@pytest.fixture(scope="module")
def unmerged(spark):
    """Return a session with AQE partition coalescing disabled, so small partitions behave like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="module")
def skewed(unmerged):
    """Return a skewed DataFrame in which half the rows are identical and many others have a null key."""
    rng = random.Random(3)
    random_rows = [
        (rng.choice([None, *"abcdef"]), rng.randrange(40)) for _ in range(1000)
    ]
    return make_df(
        unmerged, [("hot", 7)] * 1000 + random_rows, "key string, value int"
    ).repartition(16)


def get_max_partition_fraction(df) -> float:
    sizes = [
        row_count
        for _, row_count in rows_of(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(unmerged, skewed, how):
    right_df = make_df(
        unmerged,
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("z", 5)],
        "key string, extra int",
    )
    assert_results_equal(
        skew_join(skewed, right_df, ["key"], how, rows_per_salt=50),
        skewed.join(right_df, "key", how),
    )


def test_skew_join_spreads_hot_key_across_partitions(unmerged, skewed):
    right_df = make_df(unmerged, [("hot", 1)], "key string, extra int").hint("merge")
    assert get_max_partition_fraction(skewed.join(right_df, "key", "left")) >= 0.5
    assert (
        get_max_partition_fraction(
            skew_join(skewed, right_df, ["key"], "left", rows_per_salt=20)
        )
        < 0.35
    )


def test_salted_sort_spreads_duplicates_across_partitions(skewed):
    assert (
        get_max_partition_fraction(
            numbering.salted_sort(skewed, "key, value")
            .withColumn("r", F.rand())
            .where("r < 2")
        )
        < 0.35
    )


def test_global_row_numbers_are_consecutive_and_ordered(skewed):
    window = Window.orderBy(F.asc_nulls_last("key"), F.desc("value"))
    expected_df = skewed.withColumn(
        "n", (F.row_number().over(window) + 10).cast("bigint")
    )
    assert_results_equal(
        numbering.with_global_row_number(skewed, "key, value desc", "n", first=11),
        expected_df,
    )


def test_row_number_and_rank_match_window_functions(skewed):
    keyed_df = skewed.where(F.col("key").isNotNull())
    window = Window.partitionBy("key").orderBy(F.desc("value"))
    numbered_df = numbering.with_row_number(keyed_df, ["key"], ["value desc"], "n")
    assert_results_equal(
        numbered_df,
        keyed_df.withColumn("n", F.row_number().over(window).cast("bigint")),
    )
    ranked_df = numbering.with_rank(keyed_df, ["key"], "value", "n")
    assert_results_equal(
        ranked_df, keyed_df.withColumn("n", F.rank().over(window).cast("bigint"))
    )


def test_serial_index_continues_and_batch_index_restarts(spark):
    records_df = make_df(
        spark, [(1, "r", 1), (1, "r", 0)], "fetched_at int, request_id string, pos int"
    )
    existing_df = numbering.with_serial_index(records_df)
    assert rows_of(
        numbering.with_serial_index(records_df, existing_df)
        .union(existing_df)
        .select("index", "pos")
    ) == [
        (1, 0),
        (2, 1),
        (3, 0),
        (4, 1),
    ]
    assert rows_of(numbering.with_batch_index(records_df).select("index")) == [
        (0,),
        (1,),
    ]


def test_filter_new_rows_drops_existing_keys_and_later_duplicates_but_keeps_null_keys(
    spark,
):
    schema = "seq int, k int, v string"
    batch_df = make_df(
        spark,
        [
            (1, 1, "new"),
            (3, 2, "second"),
            (2, 2, "first"),
            (4, None, "x"),
            (5, None, "y"),
        ],
        schema,
    )
    new_df = selection.filter_new_rows(
        batch_df,
        make_df(spark, [(0, 1, "old"), (0, None, "old")], schema),
        ["k"],
        "seq",
    )
    assert rows_of(new_df) == [(2, 2, "first"), (4, None, "x"), (5, None, "y")]


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(200, 399)),
        (900, 900),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)

    result_df = connected_components(make_df(spark, edges, "a int, b int"), tasks=3)
    assert rows_of(result_df) == sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


def test_connected_components_converge_without_adaptive_execution(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    roots = range(0, 60, 3)
    edges = [(root + 2, root + offset) for root in roots for offset in (0, 1)]
    result_df = connected_components(make_df(session, edges, "a int, b int"))
    assert rows_of(result_df) == [
        (root + offset, root) for root in roots for offset in (1, 2)
    ]
