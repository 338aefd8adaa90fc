"""Ways of adding rows to a :class:`~quotehouse.sources.tables.Table`, by folder or by name, or to a database table.

The keyed ones read only the partitions that the new rows fall into and shuffle only the stored keys
that the new rows may have, so their cost follows the size of the change and not of the table.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quotehouse.functions.ordering import SortKeys
from quotehouse.operators.columns import enforce_schema, nan_to_null
from quotehouse.operators.joins import skew_join
from quotehouse.operators.selection import filter_new_rows
from quotehouse.sources import jdbc
from quotehouse.sources.named_tables import is_name, open_table, resolve_table
from quotehouse.sources.scratch import ScratchDir
from quotehouse.sources.tables import WritePreconditions, Load, Table, partition_by_day


def resolve_target_table(df: DataFrame, target: Table | str) -> Table:
    """``target``, or the table with that name or folder. A new one has the columns of ``df``, by day if it can be."""
    if isinstance(target, Table):
        return target
    schema = StructType(
        [StructField(field.name, field.dataType) for field in df.schema]
    )
    has_time = dict(df.dtypes).get("timestamp") == "timestamp_ntz"
    lookup = "id" if "id" in df.columns else None
    table = resolve_table(
        df.sparkSession,
        target,
        schema,
        partition_by_day() if has_time else None,
        lookup,
    )
    if not table.exists():
        return table
    stored = open_table(df.sparkSession, target)
    _reject_unknown_columns(df, stored.schema, target)
    return stored


def append_table(df: DataFrame, target: Table | str) -> int:
    """Create the table if it is absent, append by column name and return the number of rows.

    A target without a slash is a name in the session's catalog, by which any SQL then reads the table.
    If the name belongs to a table that something else has made, the rows go in through its own format.
    """
    table = resolve_target_table(df, target)
    catalog = df.sparkSession.catalog
    if (
        isinstance(target, str)
        and is_name(target)
        and catalog.tableExists(target)
        and not table.exists()
    ):
        return _insert_into(df, target)
    return table.append(df).count()


def read_overlapping_rows(
    df: DataFrame, table: Table, keys: Sequence[str]
) -> DataFrame:
    """The part of the table that can share a key with a row of ``df``: its partitions and time span."""
    if not table.follows(keys):
        return table.read()
    return read_within_bounds(
        table, **df.agg(*build_bounds_aggregates(table)).first().asDict()
    )


def build_bounds_aggregates(table: Table) -> list[Column]:
    """Aggregates that tell :func:`stored_within` where rows lie in a partitioned table. Repeats don't change them."""
    source = F.col(table.partitioning.source)
    return [
        F.collect_set(table.partitioning.value().cast("string")).alias("partitions"),
        F.min(source).cast("string").alias("first"),
        F.max(source).cast("string").alias("last"),
    ]


def read_within_bounds(
    table: Table, partitions: Collection[str], first: str | None, last: str | None
) -> DataFrame:
    """The rows of those partitions whose partitioning column lies from ``first`` to ``last``."""
    source = table.schema[table.partitioning.source]
    ends = (F.lit(end).cast(source.dataType) for end in (first, last))
    return table.read(partitions).where(F.col(source.name).between(*ends))


def insert_ignore(
    df: DataFrame,
    target: Table | str,
    keys: Sequence[str] | None = None,
    order_by: SortKeys | None = None,
) -> int:
    """Insert rows with ``nan`` as null, skip conflicts on ``keys`` and return how many went in.

    A stored row wins, also one that a rival stores meanwhile, and then the first new row in
    ``order_by``. Without keys nothing conflicts.
    """
    table = resolve_target_table(df, target)
    rows = nan_to_null(df)
    basis = table.basis(unique=keys or ())
    if keys:
        rows = filter_new_rows(
            rows, read_overlapping_rows(rows, table, keys), keys, order_by
        )
    return table.append(rows, basis=basis).count()


def insert_ignore_jdbc(
    df: DataFrame,
    database: jdbc.Database,
    table: str,
    keys: Sequence[str] = (),
    order_by: SortKeys | None = None,
    columns: Sequence[str] = ("*",),
) -> int:
    """:func:`insert_ignore` of ``columns`` into a database table, in one transaction. The stored rows stay there."""
    cleaned = nan_to_null(df)
    with ScratchDir(df.sparkSession) as scratch:
        rows = scratch.keep(
            (
                filter_new_rows(cleaned, None, keys, order_by) if keys else cleaned
            ).select(*columns)
        )
        return jdbc.append_jdbc(rows, database, table, atomic=True, keys=keys)


def upsert_by_keys(
    df: DataFrame,
    table: Table,
    keys: Sequence[str],
    basis: WritePreconditions | None = None,
) -> Load:
    """Remove every stored row whose ``keys`` occur in ``df``, and add ``df`` in the same write.

    If ``df`` was derived from the table, ``basis`` is what it was derived from.
    """
    table.require_added_columns(df)
    basis = basis or table.basis()
    added = enforce_schema(df, table.schema)
    with ScratchDir(df.sparkSession) as scratch:
        replaced = scratch.keep(df.select(*keys).distinct())
        partitions = table.partitions_of(replaced) if table.follows(keys) else None
        return table.rewrite(
            replaced,
            lambda rows: skew_join(rows, replaced, keys, "left_anti").unionByName(
                added
            ),
            partitions,
            basis,
        )


def append_missing_rows(df: DataFrame, table: Table) -> int:
    """Append the rows that the table doesn't list yet, so that a repeated job adds none. Returns all rows' number."""
    if not table.loads():
        return table.append(df).count()
    with ScratchDir(df.sparkSession) as scratch:
        rows = scratch.keep(df.select(*table.schema.names))
        table.append(rows.exceptAll(table.read()))
        return rows.count()


def _insert_into(df: DataFrame, name: str) -> int:
    schema = df.sparkSession.table(name).schema
    _reject_unknown_columns(df, schema, name)
    with ScratchDir(df.sparkSession) as scratch:
        rows = scratch.keep(enforce_schema(df, schema))
        rows.write.insertInto(name)
        return rows.count()


def _reject_unknown_columns(df: DataFrame, schema: StructType, target: str) -> None:
    unknown = [name for name in df.columns if name not in schema.names]
    if unknown:
        raise ValueError(f"Table {target} has no column {', '.join(unknown)}")
