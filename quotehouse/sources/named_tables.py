"""Tables registered in the session catalog so that SQL can query them by name.

A table's ``load=.../snapshot_date=...`` directories are the partitions of a regular external Parquet
table. The catalog's partitions are synced after each commit, so any client of the same metastore sees
only committed loads and can prune by date without this library. Every load writes new
partitions, so sessions never need to refresh a cached file listing.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from quotehouse.functions.names import quoted
from quotehouse.sources.commits import Commit, Version
from quotehouse.sources.files import HadoopFileSystem
from quotehouse.sources.tables import (
    NULL_PARTITION,
    QUOTE_LAYOUT,
    Partitioning,
    Table,
    read_table_definition,
)

_TABLE_NAME_PATTERN = re.compile(
    r"(?:spark_catalog\.)?(?:(?P<database>[A-Za-z_]\w*)\.)?(?P<table>(?!parquet$)[A-Za-z_]\w*)"
)
_LOAD_DIR_PATTERN = re.compile(r"load=\d{8,}-")


def is_name(target: str) -> bool:
    """Return whether ``target`` is ``table`` or ``database.table``. A path needs a slash or a ``.parquet`` suffix."""
    return _TABLE_NAME_PATTERN.fullmatch(str(target)) is not None


def resolve_table(
    spark: SparkSession,
    target: str,
    schema: StructType,
    partitioning: Partitioning | None = None,
    lookup: str | None = None,
) -> Table:
    """Return the table for a catalog name or path. The table doesn't have to exist yet."""
    return (CatalogTable if is_name(target) else Table)(
        spark, target, schema, partitioning, lookup
    )


def resolve_history_table(spark: SparkSession, target: str) -> Table:
    """Return the time-series table for a catalog name or path."""
    return resolve_table(spark, target, *QUOTE_LAYOUT)


def open_table(spark: SparkSession, target: str) -> Table:
    """Open an existing table by catalog name or path, using its stored definition."""
    if not is_name(target):
        return Table.open(spark, target)
    return CatalogTable(
        spark,
        target,
        *read_table_definition(
            HadoopFileSystem(spark, get_table_location(spark, target))
        ),
    ).create()


def get_table_location(spark: SparkSession, name: str) -> str:
    """Return the table's location from the catalog, or its default location if it isn't registered."""
    database, table = _parts(spark, name)
    if spark.catalog.tableExists(f"{quoted(database)}.{quoted(table)}"):
        metadata = json.loads(
            spark.sql(
                f"DESCRIBE EXTENDED {quoted(database)}.{quoted(table)} AS JSON"
            ).first()[0]
        )
        if "location" not in metadata:
            raise ValueError(f"{name} is a view, not a table")
        return metadata["location"]
    if spark.catalog.databaseExists(database):
        return f"{spark.catalog.getDatabase(database).locationUri}/{table}"
    return (
        f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{database}.db/{table}"
    )


class CatalogTable(Table):
    """A :class:`Table` registered in the catalog as ``name``, with additional ``load`` and partition columns.

    It is stored at ``location``, by default under its database's directory. The commit log remains the source
    of truth: a catalog that has missed a commit or lost the table (as an in-memory one does) is synced on the
    next ``create`` or write. Appended partitions become visible atomically, in batches of up to 100. Replaced
    partitions are dropped just before their replacements are added, so SQL queries never see duplicate rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
        lookup: str | None = None,
        location: str | None = None,
    ):
        super().__init__(
            spark,
            location or get_table_location(spark, name),
            schema,
            partitioning,
            lookup,
        )
        self._database, table = _parts(spark, name)
        self.name, self._sql_name = (
            f"{self._database}.{table}",
            f"{quoted(self._database)}.{quoted(table)}",
        )
        self._listed_version: int | None = None

    def create(self) -> CatalogTable:
        """Create the database and the table if they are absent. Raises if the name belongs to another table."""
        if self._listed_version is None:
            self._refuse_foreign_table()
            super().create()
            partition_fields = [
                field
                for field in self._scan_folders([]).schema
                if field.name not in self.schema.names
            ]
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(self._database)}")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._sql_name} ({_format_column_definitions(self.schema)}) USING parquet"
                f" PARTITIONED BY ({', '.join(filter(None, ['`load` string', _format_column_definitions(partition_fields)]))})"
                f" LOCATION {_text(self.files.qualified())}"
            )
        self._update_catalog()
        return self

    def _commit(self, commit: Commit, read_version: Version) -> bool:
        committed = super()._commit(commit, read_version)
        if committed:
            self._update_catalog()
        return committed

    def _refuse_foreign_table(self) -> None:
        if self.spark.catalog.tableExists(self._sql_name):
            if (
                not self.exists()
                or get_table_location(self.spark, self.name) != self.files.qualified()
            ):
                raise ValueError(f"{self.name} is the name of another table")

    def _update_catalog(self) -> None:
        """Sync the catalog with the commit log, repeating while concurrent writers commit.

        The catalog is read before the log, so its listing is never newer than the version being synced.
        """
        while self._listed_version != self.log.latest().number:
            partition_rows = self.spark.sql(
                f"SHOW PARTITIONS {self._sql_name}"
            ).collect()
            load_folders = (
                folder
                for (folder,) in partition_rows
                if _LOAD_DIR_PATTERN.match(folder)
            )
            catalog_partitions = {
                re.sub("=null$", f"={NULL_PARTITION}", folder)
                for folder in load_folders
            }
            version = self.log.latest()
            committed_partitions = {
                self._folder(load, partition)
                for load, partitions in version.loads.items()
                for partition in partitions
            }
            catalog_columns = self.spark.table(self._sql_name).columns
            if missing_fields := [
                field
                for field in self.added_columns()
                if field.name not in catalog_columns
            ]:
                self.spark.sql(
                    f"ALTER TABLE {self._sql_name} ADD COLUMNS ({_format_column_definitions(missing_fields)})"
                )
            if stale_partitions := sorted(catalog_partitions - committed_partitions):
                self.spark.sql(
                    f"ALTER TABLE {self._sql_name} DROP IF EXISTS {', '.join(map(_format_partition_spec, stale_partitions))}"
                )
            if new_partitions := sorted(committed_partitions - catalog_partitions):
                self.spark.sql(
                    f"ALTER TABLE {self._sql_name} ADD IF NOT EXISTS {' '.join(map(_format_partition_spec, new_partitions))}"
                )
            self._listed_version = version.number


def _parts(spark: SparkSession, name: str) -> tuple[str, str]:
    match = _TABLE_NAME_PATTERN.fullmatch(name)
    if match is None:
        raise ValueError(
            f"Expected TABLE or DATABASE.TABLE of letters, digits and underscores, got {name!r}"
        )
    return (match["database"] or spark.catalog.currentDatabase()).lower(), match[
        "table"
    ].lower()


def _format_column_definitions(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def _format_partition_spec(folder: str) -> str:
    pairs = (segment.split("=", 1) for segment in folder.split("/"))
    assignments = (
        f"{quoted(name)} = {'NULL' if value == NULL_PARTITION else _text(value)}"
        for name, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
