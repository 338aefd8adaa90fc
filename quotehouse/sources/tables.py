"""Parquet tables with atomic writes and support for concurrent writers.

Plain Parquet has no transactions, and overwriting a partition deletes its files before the new ones
are in place. Each write (a "load") therefore gets its own directory, which becomes visible on commit::

    quotes/_schema.json
    quotes/_commits/0000000001.json
    quotes/load=00000001-append-3f9a1c/snapshot_date=2025-07-28/part-....parquet
    quotes/load=00000002-replace-81be04/...    supersedes earlier loads in the partitions it replaces

Superseded loads stay on disk, so a job can read the partitions it overwrites and a failed job leaves
the table unchanged. Writers use optimistic concurrency control instead of locks. An append that loses
a commit race resolves its key and ``index`` conflicts and retries, while a write that would overwrite
rows it hasn't read is rejected.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quotehouse import schemas
from quotehouse.functions.names import column, quoted
from quotehouse.operators.columns import enforce_schema
from quotehouse.operators.joins import bloom_semi_join, split_by_bloom_filter
from quotehouse.sources.commits import Commit, CommitLog, Version
from quotehouse.sources.files import HadoopFileSystem

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_SCHEMA_FILE = "_schema.json"
_FILES_PER_TASK = 4
_ROWS_PER_PAGE = 2000


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the same partitions. Nothing was committed, so the job is safe to retry."""


@dataclass(frozen=True)
class Partitioning:
    """A partition column derived from the ``source`` column by the ``sql`` expression. Must be low-cardinality."""

    name: str
    source: str
    sql: str

    def value(self) -> Column:
        return F.expr(self.sql).alias(self.name)


def partition_by_day(
    source: str = "timestamp", name: str = "snapshot_date"
) -> Partitioning:
    """Partition by UTC date."""
    return Partitioning(name, source, f"CAST({quoted(source)} AS DATE)")


def partition_by_hash(source: str, num_buckets: int) -> Partitioning:
    """Hash-partition into a fixed number of buckets of roughly equal size."""
    return Partitioning(
        "bucket", source, f"pmod(xxhash64({quoted(source)}), {num_buckets})"
    )


@dataclass(frozen=True)
class WritePreconditions:
    """The assumptions a writer makes based on the table ``version`` it started from.

    Its rows' ``unique`` keys are not already stored, ``index`` values above ``greatest`` are unused,
    and, if ``exclusive`` is set, no other writer modifies its partitions.
    """

    version: Version
    unique: Sequence[str] = ()
    greatest: int | None = None
    exclusive: bool = False


@dataclass(frozen=True)
class Load:
    """A single write to a table, with the ``partitions`` it wrote to and its maximum ``index`` (``greatest``)."""

    table: Table
    name: str
    partitions: Sequence[str]
    greatest: int | None = None

    def read(self) -> DataFrame:
        return self.table.read_folders(
            (self.name, partition) for partition in self.partitions
        )

    def count(self) -> int:
        """Return the number of rows written, based on the Parquet footers."""
        return self.read().count()


class Table:
    """A directory of loads with a declared schema whose non-null constraints are enforced.

    If a ``lookup`` column is set, each file is sorted by it and written with small pages and a Bloom filter.
    Point lookups then skip files without a match and read only about one page from each remaining file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
        lookup: str | None = None,
    ):
        self.spark = spark
        self.partitioning = partitioning
        self.lookup = lookup
        self.files = HadoopFileSystem(spark, path)
        self.path = self.files.root
        self.log = CommitLog(self.files)
        self._declared = schema
        self._first_read: Version | None = None
        self._own_loads: set[str] = set()

    @staticmethod
    def open(spark: SparkSession, path: str) -> Table:
        """Open an existing table using the definition it was created with."""
        return Table(spark, path, *read_table_definition(HadoopFileSystem(spark, path)))

    @property
    def schema(self) -> StructType:
        """The declared columns, followed by any added through schema evolution."""
        return StructType(self._declared.fields + self.added_columns())

    def added_columns(self) -> list[StructField]:
        return [StructField.fromJson(field) for field in self.log.latest().columns]

    def exists(self) -> bool:
        return self.files.exists(_SCHEMA_FILE)

    def create(self) -> Table:
        """Create the table if it doesn't exist. Raise if the directory holds other files or a different table."""
        partitioning = self.partitioning and asdict(self.partitioning)
        definition = {
            "columns": self._declared.jsonValue(),
            "partitioning": partitioning,
            "lookup": self.lookup,
        }
        if not self.exists():
            # Check again: a writer creating the table concurrently publishes the schema before any other visible file.
            if self.files.glob("[!.]*") and not self.exists():
                raise ValueError(
                    f"{self.path} holds files that aren't a table; migrate them instead"
                )
            self.files.publish(_SCHEMA_FILE, json.dumps(definition, indent=1))
        if json.loads(self.files.read(_SCHEMA_FILE)) != definition:
            raise ValueError(f"Table {self.path} was created with another schema")
        return self

    def widen(self, fields: Sequence[StructField]) -> Table:
        """Add any missing nullable columns to the schema. Existing rows aren't rewritten and read them as null."""
        self.create()
        while True:
            base_version = self.log.latest()
            existing_names = {
                *self._declared.names,
                *(field_json["name"] for field_json in base_version.columns),
            }
            missing_fields = [
                field.jsonValue()
                for field in fields
                if field.name not in existing_names
            ]
            if not missing_fields or self._commit(
                Commit(columns=missing_fields), base_version
            ):
                return self

    def loads(self) -> list[str]:
        """Return the committed loads that haven't been fully superseded, oldest first."""
        return list(self.log.latest().loads)

    def basis(
        self, unique: Sequence[str] = (), serial: bool = False, exclusive: bool = False
    ) -> WritePreconditions:
        """Capture a write's preconditions; call before reading. With ``serial``, include the maximum ``index``."""
        version = self.log.latest()
        return WritePreconditions(
            version, unique, (version.serial or 0) if serial else None, exclusive
        )

    def follows(self, keys: Sequence[str]) -> bool:
        """Return whether ``keys`` include the partition source column, so equal keys share a partition."""
        return self.partitioning is not None and self.partitioning.source in keys

    def partitions_of(self, rows: DataFrame) -> list[str] | None:
        """Return the partitions that ``rows`` belong to, or None if the table is unpartitioned."""
        if self.partitioning is None:
            return None
        values = (
            rows.select(self.partitioning.value().cast("string")).distinct().collect()
        )
        return sorted(value or NULL_PARTITION for (value,) in values)

    def read(
        self,
        partitions: Collection[str] | None = None,
        loads: Collection[str] | None = None,
        version: Version | None = None,
    ) -> DataFrame:
        """Read the latest or a given version of the table, optionally limited to some partitions or loads."""
        return self.scan(partitions, loads, version).select(
            *map(column, self.schema.names)
        )

    def scan(
        self,
        partitions: Collection[str] | None = None,
        loads: Collection[str] | None = None,
        version: Version | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but include the partition column so that filters on it prune partitions."""
        version = version or self.log.latest()
        if not version.number and self.files.glob("load=*/_COMMITTED"):
            raise ValueError(
                f"{self.path} has commit markers in place of numbered commits; export it and load it anew"
            )
        self._first_read = self._first_read or version
        return self._scan_folders(_list_load_partitions(version, partitions, loads))

    def read_folders(self, folders: Iterable[tuple[str, str]]) -> DataFrame:
        """Read the given (load, partition) pairs, even if they are uncommitted or superseded."""
        return self._scan_folders(folders).select(*map(column, self.schema.names))

    def is_clustered(self, rows: DataFrame) -> bool:
        """Return whether a scan can be written without a shuffle, as with historical data in load order.

        The scan needs enough tasks to use the whole cluster, and most tasks must span only a few partitions.
        """
        num_tasks = rows.rdd.getNumPartitions()
        if num_tasks < self.spark.sparkContext.defaultParallelism:
            return False
        output_files_df = rows.select(
            F.spark_partition_id(), self.partitioning.value()
        ).distinct()
        num_files, num_partitions = output_files_df.agg(
            F.count("*"), F.count_distinct(self.partitioning.name)
        ).first()
        return num_files <= _FILES_PER_TASK * (num_tasks + num_partitions)

    def append(
        self,
        rows: DataFrame,
        clustered: bool = False,
        basis: WritePreconditions | None = None,
    ) -> Load:
        """Append rows, matching columns by name.

        Rows are rebalanced into evenly sized files per partition unless they are ``clustered``,
        meaning each task already holds rows from only a few partitions.

        If other writers have committed since ``basis``, rows with conflicting unique keys are dropped and
        conflicting ``index`` values are shifted into a reserved range. The reservation means a slow writer
        renumbers only once, no matter how many faster writers commit ahead of it.
        """
        load = self._stage(rows, "append", clustered)
        basis = basis or self.basis()
        base_version = basis.version
        base_index = basis.greatest
        has_reservation = False
        while not self._commit(
            Commit(load.name, load.partitions, serial=load.greatest), base_version
        ):
            latest_version = self.log.latest()
            concurrent_commits = self.log.between(
                base_version.number, latest_version.number
            )
            if basis.exclusive and any(
                c.touches(load.partitions) for c in concurrent_commits
            ):
                raise self._refusal(load)
            remaining_df = self._without_taken_keys(
                load, basis.unique, base_version, latest_version
            )
            index_offset = 0
            if base_index is not None and load.greatest is not None:
                # A full table overwrite resets the index sequence, which invalidates any reservation.
                sequence_was_reset = any(c.replaces is None for c in concurrent_commits)
                if sequence_was_reset or (
                    not has_reservation and (latest_version.serial or 0) > base_index
                ):
                    index_offset = (
                        self._reserve(load.greatest - base_index) - base_index
                    )
                    base_index = base_index + index_offset
                    has_reservation = True
            if remaining_df is not None or index_offset:
                load = self._restage(load, remaining_df, index_offset)
            base_version = latest_version
        return load

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        clustered: bool = False,
        basis: WritePreconditions | None = None,
    ) -> Load:
        """Overwrite the given partitions, or the whole table, with ``rows``.

        Raises :class:`ConcurrentWriteError` if they have changed since ``basis``. Without one, the check covers
        other writers' commits since this instance first read the table, as ``rows`` may derive from that read.
        """
        self.require_added_columns(rows)
        load = self._stage(rows, "replace", clustered)
        replaced_partitions = (
            None if partitions is None else sorted({*partitions, *load.partitions})
        )
        commit = Commit(load.name, load.partitions, replaced_partitions, load.greatest)
        base_version = basis.version if basis else self._first_read or self.log.latest()
        while not self._commit(commit, base_version):
            latest_version = self.log.latest()
            concurrent_commits = [
                c
                for c in self.log.between(base_version.number, latest_version.number)
                if basis or c.load not in self._own_loads
            ]
            has_index_conflict = (
                basis
                and basis.greatest is not None
                and (latest_version.serial or 0) > basis.greatest
            )
            if has_index_conflict or any(
                c.touches(commit.replaces) for c in concurrent_commits
            ):
                raise self._refusal(load)
            base_version = latest_version
        return load

    def replace_in_parts(
        self,
        unchanged_df: DataFrame,
        changed_df: DataFrame,
        partitions: Collection[str] | None = None,
        clustered: bool = False,
        basis: WritePreconditions | None = None,
    ) -> Load:
        """Call :meth:`replace` with the union of both DataFrames. If ``clustered``, shuffle only ``changed_df``."""
        if clustered and self.partitioning:
            partition_col = self.partitioning.name
            changed_df = (
                changed_df.select("*", self.partitioning.value())
                .hint("rebalance", partition_col)
                .drop(partition_col)
            )
        return self.replace(
            unchanged_df.unionByName(changed_df), partitions, clustered, basis
        )

    def rewrite(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        basis: WritePreconditions | None = None,
    ) -> Load:
        """Rewrite partitions, applying ``transform`` to the rows whose keys are in ``keys_df``.

        ``transform`` also receives all rows of a few other keys (Bloom filter false positives) and must return
        those unchanged. The rest are copied without a shuffle, unless there are enough small files to make
        compaction worthwhile. ``keys_df`` is evaluated several times and must be deterministic.
        """
        stored_df = self.read(partitions)
        candidates_df, unchanged_df = split_by_bloom_filter(
            stored_df, keys_df, keys_df.columns
        )
        stored_partitions = {
            partition
            for _, partition in _list_load_partitions(self.log.latest(), partitions)
        }
        has_few_files = len(stored_df.inputFiles()) <= _FILES_PER_TASK * (
            stored_df.rdd.getNumPartitions() + len(stored_partitions)
        )
        return self.replace_in_parts(
            unchanged_df, transform(candidates_df), partitions, has_few_files, basis
        )

    def require_added_columns(self, rows: DataFrame) -> None:
        """Raise if the replacement ``rows`` are missing any column added through schema evolution."""
        missing_columns = [
            field.name
            for field in self.added_columns()
            if field.name not in rows.columns
        ]
        if missing_columns:
            raise ValueError(
                f"Rewriting {self.path} would lose its added columns: {', '.join(missing_columns)}"
            )

    def compact(self, max_loads: int = 1) -> list[str]:
        """Compact partitions that span more than ``max_loads`` loads into one load and return those partitions."""
        basis = self.basis()
        fragmented = sorted(
            partition
            for partition, num_loads in self.loads_per_partition().items()
            if num_loads > max_loads
        )
        if fragmented:
            self.replace(self.read(fragmented), fragmented, basis=basis)
        return fragmented if self.partitioning else []

    def loads_per_partition(self) -> Counter[str]:
        return Counter(
            partition for _, partition in _list_load_partitions(self.log.latest())
        )

    def obsolete_folders(self) -> list[str]:
        """List the directories of failed and superseded loads, which are safe to delete while no job is running."""
        all_folders = self.files.glob(self._folder("load=*", "*"))
        active_folders = {
            self._folder(*pair) for pair in _list_load_partitions(self.log.latest())
        }
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    def remove_own_obsolete_folders(self) -> None:
        """Delete the obsolete directories written by this instance. Those from earlier runs are never deleted."""
        for path in self.obsolete_folders():
            folder = path.removeprefix(f"{self.path}/")
            if folder.split("/")[0] in self._own_loads:
                self.files.delete(folder)

    def _commit(self, commit: Commit, base_version: Version) -> bool:
        return self.log.add(commit, base_version)

    def _folder(self, load_name: str, partition: str) -> str:
        return (
            f"{load_name}/{self.partitioning.name}={partition}"
            if self.partitioning
            else load_name
        )

    def _scan_folders(self, folders: Iterable[tuple[str, str]]) -> DataFrame:
        paths = [f"{self.path}/{self._folder(*pair)}" for pair in folders]
        template_df = (
            self.spark.range(0)
            .select(F.lit(None).cast(self.schema.toNullable()).alias("row"))
            .select("row.*")
        )
        empty_df = (
            template_df.select("*", self.partitioning.value())
            if self.partitioning
            else template_df
        ).limit(0)
        if not paths:
            return empty_df
        return (
            self.spark.read.schema(empty_df.schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .drop("load")
        )

    def _stage(self, rows: DataFrame, operation: str, clustered: bool) -> Load:
        """Write the rows to a new load directory, which is invisible to readers until it is committed."""
        self.create()
        load_name = f"load={self.log.latest().number + 1:08d}-{operation}-{uuid.uuid4().hex[:12]}"
        partition_cols = [self.partitioning.name] if self.partitioning else []

        output_df = enforce_schema(rows, self.schema)
        options = {}
        observation = Observation()
        if has_index := ("index", "bigint") in output_df.dtypes:
            output_df = output_df.observe(observation, F.max("index").alias("greatest"))
        if self.partitioning:
            output_df = output_df.select("*", self.partitioning.value())
            if not clustered:
                output_df = output_df.hint("rebalance", *partition_cols)
        if self.lookup:
            output_df = output_df.sortWithinPartitions(
                *partition_cols, column(self.lookup)
            )
            options = {
                f"parquet.bloom.filter.enabled#{self.lookup}": True,
                "parquet.bloom.filter.adaptive.enabled": True,
                "parquet.page.row.count.limit": _ROWS_PER_PAGE,
            }
        output_df.write.options(**options).partitionBy(*partition_cols).parquet(
            f"{self.path}/{load_name}"
        )
        self._own_loads.add(load_name)
        folders = (
            self.files.glob(self._folder(load_name, "*")) if self.partitioning else [""]
        )
        load = Load(self, load_name, [folder.rpartition("=")[2] for folder in folders])
        # Spark may optimise away the observation on an empty write, so only read it if rows were written.
        if has_index and load.partitions and (self.partitioning or load.count()):
            return Load(self, load_name, load.partitions, observation.get["greatest"])
        return load

    def _without_taken_keys(
        self,
        load: Load,
        keys: Sequence[str],
        base_version: Version,
        latest_version: Version,
    ) -> DataFrame | None:
        """Return the load's rows minus those with keys committed between the versions, or None if none conflict."""
        folders = _list_load_partitions(
            latest_version,
            load.partitions if self.follows(keys) else None,
            latest_version.loads.keys() - base_version.loads.keys(),
        )
        if not keys or not folders:
            return None
        staged_df = load.read()
        committed_keys_df = bloom_semi_join(
            self.read_folders(folders).select(*keys), staged_df, keys
        ).distinct()
        if (
            staged_df.select(*keys)
            .join(committed_keys_df, list(keys), "left_semi")
            .isEmpty()
        ):
            return None
        return staged_df.join(committed_keys_df, list(keys), "left_anti")

    def _reserve(self, count: int) -> int:
        """Reserve ``count`` index values, like a database sequence, and return the value just before the range."""
        while True:
            base_version = self.log.latest()
            max_index = base_version.serial or 0
            if self._commit(Commit(serial=max_index + count), base_version):
                return max_index

    def _restage(
        self, load: Load, remaining_df: DataFrame | None, index_offset: int
    ) -> Load:
        df = load.read() if remaining_df is None else remaining_df
        df = (
            df.withColumn("index", F.col("index") + index_offset)
            if index_offset
            else df
        )
        restaged_load = self._stage(df, "append", clustered=remaining_df is None)
        self.files.delete(load.name)
        return restaged_load

    def _refusal(self, load: Load) -> ConcurrentWriteError:
        self.files.delete(load.name)
        return ConcurrentWriteError(
            f"Another writer changed {self.path} while {load.name} was prepared"
        )


class MergeOnReadTable(Table):
    """A table that stores changes as appends and merges each key's rows with ``combine`` at read time.

    Write cost is proportional to the size of the change. A partition is compacted only once it spans more
    than ``max_loads`` loads. ``combine`` must return the same result for duplicated or partially merged rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning,
        combine: Callable[[DataFrame], DataFrame],
        max_loads: int = 64,
        lookup: str | None = None,
    ):
        super().__init__(spark, path, schema, partitioning, lookup)
        self.combine, self.max_loads = combine, max_loads

    def read(
        self,
        partitions: Collection[str] | None = None,
        loads: Collection[str] | None = None,
        version: Version | None = None,
    ) -> DataFrame:
        return self.combine(super().read(partitions, loads, version)).select(
            *self.schema.names
        )

    def merge(self, rows: DataFrame) -> None:
        self.append(self.combine(rows))
        self.compact(self.max_loads)


# Schema, partitioning and lookup column of the time-series table: partitioned by snapshot date, sorted by asset ID.
QUOTE_LAYOUT = (schemas.STORED_QUOTE, partition_by_day(), "id")


def quote_table(spark: SparkSession, path: str) -> Table:
    """Return the time-series table at ``path``, including any columns added through schema evolution."""
    return Table(spark, path, *QUOTE_LAYOUT)


def read_table_definition(
    fs: HadoopFileSystem,
) -> tuple[StructType, Partitioning | None, str | None]:
    """Return the schema, partitioning and lookup column that the table at the root of ``fs`` was created with."""
    if not fs.exists(_SCHEMA_FILE):
        raise ValueError(f"There is no table at {fs.root}")
    definition = json.loads(fs.read(_SCHEMA_FILE))
    partitioning = definition["partitioning"] and Partitioning(
        **definition["partitioning"]
    )
    return (
        StructType.fromJson(definition["columns"]),
        partitioning,
        definition["lookup"],
    )


def _list_load_partitions(
    version: Version,
    partitions: Collection[str] | None = None,
    loads: Collection[str] | None = None,
) -> list[tuple[str, str]]:
    partition_filter, load_filter = (
        None if names is None else set(names) for names in (partitions, loads)
    )
    return [
        (load_name, partition)
        for load_name, load_partitions in version.loads.items()
        if load_filter is None or load_name in load_filter
        for partition in load_partitions
        if partition_filter is None or partition in partition_filter
    ]
