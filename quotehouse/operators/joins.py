"""Skew-resistant equi-joins, and pre-filters that reduce the large side of a join."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.functions.names import column

MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 20_000
MAX_SALTS = 2048
BLOOM_WORDS = 1 << 21
MAX_LISTED_VALUES = 1000


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join on ``keys``, salting the hot keys of ``left`` to spread them over many tasks.

    ``right`` must have few rows per key, and ``how`` must be an inner, left, semi or anti join.
    Adaptive query execution splits skewed partitions only when both sides come directly from a
    shuffle, which rules out a join to an aggregate, so the hot keys are salted here. An eager job
    finds them before the join is planned, so ``left`` should be cheap to read. At most ``MAX_HOT_KEYS``
    hot keys are broadcast; any key beyond that limit has under 0.1% of the rows.
    """
    keys = list(keys)
    num_salts = F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(MAX_SALTS)).cast(
        "int"
    )
    hot_keys_df = (
        left.groupBy(*keys)
        .count()
        .where(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(
            *(F.col(key).alias(f"_hot_{key}") for key in keys),
            num_salts.alias("_salts"),
        )
    )
    hot_keys_table = hot_keys_df.toArrow()
    if not hot_keys_table.num_rows:
        return left.join(right, keys, how)
    broadcast_hot_keys = F.broadcast(
        left.sparkSession.createDataFrame(hot_keys_table, hot_keys_df.schema)
    )
    # Null keys never match in the final join, but they can cause skew, so they are salted too.
    is_hot = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys]

    # Hash the partition ID too, so that duplicate rows don't all get the same salt.
    left_columns, right_columns = (
        list(map(column, side.columns)) for side in (left, right)
    )
    hashed_salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *left_columns), F.col("_salts")
    ).cast("int")
    salt = F.when(F.col("_salts").isNull(), 0).otherwise(hashed_salt)
    exploded_salts = F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1))
    salted_left = left.join(broadcast_hot_keys, is_hot, "left").select(
        *left_columns, salt.alias("_salt")
    )
    salted_right = right.join(broadcast_hot_keys, is_hot, "left").select(
        *right_columns, exploded_salts.alias("_salt")
    )
    return salted_left.join(salted_right, [*keys, "_salt"], how).drop("_salt")


def bloom_semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], words: int = BLOOM_WORDS
) -> DataFrame:
    """Keep the rows whose ``keys`` occur in ``keys_df``, plus a few false positives, without shuffling ``df``.

    Uses a blocked Bloom filter in which each key sets four bits of one 64-bit word. Only non-zero words are
    broadcast, so at most ``words``. With the default, the false positive rate is under 1% up to ten
    million keys and rises gradually beyond that. ``keys_df`` is re-evaluated and must yield the same keys.
    """
    return df.join(*_build_bloom_filter(df, keys_df, keys, words), "left_semi")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], words: int = BLOOM_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that pass :func:`bloom_semi_join` and those definitely not in ``keys_df``.

    Each row is in exactly one output, and rows with equal keys, including null keys, are in the same one.
    """
    bloom_filter, might_contain = _build_bloom_filter(df, keys_df, keys, words)
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def build_key_filter(keys_df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps at least the rows whose ``key`` occurs in ``keys_df``.

    Up to ``MAX_LISTED_VALUES`` values are collected and pushed down to the scan, which can then skip
    files and pages. Larger key sets fall back to :func:`bloom_semi_join`.
    """
    values = [
        value
        for (value,) in keys_df.select(key)
        .distinct()
        .limit(MAX_LISTED_VALUES + 1)
        .collect()
    ]
    if len(values) > MAX_LISTED_VALUES:
        return lambda df: bloom_semi_join(df, keys_df, [key])
    return lambda df: df.where(F.col(key).isin(values))


def _build_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], words: int
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter for the keys of ``keys_df`` and the join condition that tests rows of ``df``."""
    key_hash = F.xxhash64(*map(column, keys))
    one = F.lit(1).cast("long")
    word_index = F.shiftrightunsigned(key_hash, 24) % words
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(0, 24, 6)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )
    # Cast to the key types of ``df``: equal values have equal hashes only if their types match.
    cast_keys_df = keys_df.select(
        *(column(key).try_cast(df.schema[key].dataType).alias(key) for key in keys)
    )
    bloom_filter = F.broadcast(
        cast_keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    )
    return bloom_filter, (word_index == bloom_filter["_word"]) & (
        bloom_filter["_bits"].bitwiseAND(bitmask) == bitmask
    )
