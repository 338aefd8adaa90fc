"""Read from and append to tables in a relational database.

Data is transferred between the executors and the database. The driver only issues individual
statements, in standard SQL compatible with PostgreSQL and the Derby version bundled with Spark.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from quotehouse.functions.names import quoted as spark_identifier
from quotehouse.functions.ordering import SortKeys, parse_sort_keys
from quotehouse.operators.query import filter_rows, limit_rows, sort_rows
from quotehouse.sources import attempts, jdbc_ranges
from quotehouse.sources.scratch import materialize

URL_SETTING = "spark.quotehouse.jdbc.url"

_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
    "string": "TEXT",
}
_READ_OPTIONS = {"preferTimestampNTZ": "true", "fetchsize": "10000"}
_TABLE_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
_MAX_SPLIT_COLUMNS = 3

# Column names, as a list or a comma-separated string.
Columns = str | Sequence[str]


@dataclass(frozen=True)
class Database:
    """A JDBC URL and Spark connection options, such as ``user`` and ``password``."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def column_type(self, column: StructField) -> str:
        sql_type = _SQL_TYPES[column.dataType.simpleString()]
        if sql_type == "TEXT" and self.is_derby:
            # Derby can't compare CLOBs, and Spark can't write nulls to a Derby VARCHAR column.
            sql_type = "CLOB" if column.nullable else "VARCHAR(32672)"
        return sql_type if column.nullable else f"{sql_type} NOT NULL"


class Transaction:
    """A transaction on a single JDBC connection. Commits on success and rolls back on error."""

    def __init__(self, spark: SparkSession, database: Database):
        jvm = spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        for name, value in database.options.items():
            properties.setProperty(name, value)
        if "driver" in database.options:
            # JARs passed to spark-submit are visible only to the context class loader.
            loader = jvm.Thread.currentThread().getContextClassLoader()
            connect = loader.loadClass(database.options["driver"]).newInstance().connect
        else:
            connect = jvm.java.sql.DriverManager.getConnection
        self._connection = connect(database.url, properties)
        self._connection.setAutoCommit(False)
        self._types = jvm.java.sql.JDBCType

    def execute(self, sql: str) -> int:
        """Execute a statement and return the number of affected rows."""
        return self._connection.createStatement().executeUpdate(sql)

    def fetch(self, sql: str, as_text: bool = False) -> list[tuple]:
        """Run a query and collect its rows on the driver. Intended for small results."""
        result_set = self._connection.createStatement().executeQuery(sql)
        num_columns = result_set.getMetaData().getColumnCount()
        get_value = result_set.getString if as_text else result_set.getObject
        rows = []
        while result_set.next():
            rows.append(tuple(get_value(i + 1) for i in range(num_columns)))
        return rows

    def column_types(self, sql: str) -> dict[str, str]:
        """Return the JDBC type name of each column of a query, without executing it."""
        metadata = self._connection.prepareStatement(sql).getMetaData()
        indices = range(1, metadata.getColumnCount() + 1)
        return {
            metadata.getColumnLabel(i): self._types.valueOf(
                metadata.getColumnType(i)
            ).name()
            for i in indices
        }

    def has_schema(self, schema: str) -> bool:
        return self._connection.getMetaData().getSchemas(None, schema).next()

    def tables(self, schema: str = "") -> list[str]:
        """Return the table names in ``schema``, which defaults to the connection's current schema."""
        result_set = self._connection.getMetaData().getTables(
            None, schema or self._connection.getSchema(), "%", None
        )
        names = []
        while result_set.next():
            if result_set.getString("TABLE_TYPE") in ("TABLE", "PARTITIONED TABLE"):
                names.append(result_set.getString("TABLE_NAME"))
        return sorted(names)

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type, *_) -> None:
        try:
            if exc_type is None:
                self._connection.commit()
            else:
                self._connection.rollback()
        finally:
            self._connection.close()


def list_tables(spark: SparkSession, database: Database) -> list[str]:
    with Transaction(spark, database) as transaction:
        return transaction.tables()


def create_table(
    spark: SparkSession,
    database: Database,
    table: str,
    schema: StructType,
    serial: str | None = None,
    unique: Sequence[str] = (),
) -> None:
    """Create ``table`` or ``schema.table`` if it doesn't exist. ``serial`` names an identity column."""
    definitions = [
        f"{_quote_identifier(column.name)} {database.column_type(column)}"
        + (" GENERATED BY DEFAULT AS IDENTITY" if column.name == serial else "")
        for column in schema
    ]
    length_columns = {
        f"{name}_length": name
        for name in _get_padding_sensitive_keys(database, schema, unique)
    }
    definitions += [
        f"{_quote_identifier(length_column)} INTEGER GENERATED ALWAYS AS (LENGTH({_quote_identifier(name)}))"
        for length_column, name in length_columns.items()
    ]
    if unique:
        definitions.append(
            f"UNIQUE ({_format_column_list([*unique, *length_columns])})"
        )
    owner, _, name = table.rpartition(".")
    with Transaction(spark, database) as transaction:
        if owner and not transaction.has_schema(owner):
            transaction.execute(f"CREATE SCHEMA {_quote_identifier(owner)}")
        if name not in transaction.tables(owner):
            transaction.execute(
                f"CREATE TABLE {quote_table_name(table)} ({', '.join(definitions)})"
            )


def read_jdbc(
    spark: SparkSession,
    database: Database,
    table: str | None = None,
    query: str | None = None,
    partition: Columns | None = None,
) -> DataFrame:
    """Read a table, or a query written in the database's SQL dialect.

    With ``partition``, one or more numeric, temporal or string columns, the read is range-partitioned
    evenly across the database's connections (see :mod:`quotehouse.sources.jdbc_ranges`). Spark pushes
    subsequent filters and column pruning down to the database.
    """
    if (table is None) == (query is None):
        raise ValueError("Give either a table or a query")
    source = quote_table_name(table) if query is None else f"({query}) AS source"
    predicates = (
        _build_range_predicates(spark, database, source, _parse_column_names(partition))
        if partition
        else None
    )
    return spark.read.jdbc(
        database.url,
        source,
        predicates=predicates,
        properties=_READ_OPTIONS | dict(database.options),
    )


def read_top_n(
    spark: SparkSession,
    database: Database,
    table: str,
    where: str | None = None,
    order_by: SortKeys | None = None,
    limit: int | None = None,
    partition: Columns | None = None,
) -> DataFrame:
    """Filter a table by a Spark SQL predicate, then sort and limit it, using pushdown where it is safe.

    With pushdown, only the top rows are transferred. Spark sorts and limits a :func:`read_jdbc` result instead
    if there is no limit, if a sort key is a string (databases use their own collation), or if the database is
    Derby, for which Spark loses the pushed-down limit. The ``pushDownLimit`` option overrides the Derby check.
    """
    pushdown_enabled = (
        database.options.get("pushDownLimit", str(not database.is_derby)).lower()
        == "true"
    )
    df = (
        _read_catalog_table(spark, database, table)
        if limit and pushdown_enabled
        else None
    )
    sort_columns = [name for name, _, _ in parse_sort_keys(order_by)]
    if df is None or any(
        isinstance(field.dataType, StringType)
        for field in df.select(*sort_columns).schema
    ):
        df = read_jdbc(spark, database, table, partition=partition)
    return limit_rows(sort_rows(filter_rows(df, where), order_by), limit)


def query_database(
    spark: SparkSession,
    database: Database,
    sql: str,
    where: str | None = None,
    order_by: SortKeys | None = None,
    limit: int | None = None,
    partition: Columns | None = None,
    snapshot: bool = False,
) -> DataFrame:
    """Run ``sql`` in the database with the filter, sort and limit pushed down, transferring only the resulting rows.

    ``sql`` and the ``where`` predicate use the database's dialect. Nulls sort as the largest value
    unless a sort key specifies otherwise. A blank filter or sort order is ignored, as is a limit of 0.

    Without a limit, the result is read once, range-partitioned by the ``partition`` columns, and materialized
    before Spark sorts it. These default to the first columns with exact types, which are usually the keys. Each
    connection runs the query for its own range. For an expensive or non-deterministic query, ``snapshot``
    runs it once into a staging table, which requires permission to create tables.
    """
    if limit is not None and limit < 0:
        raise ValueError(f"A row limit can't be negative, got {limit}")
    sort_exprs = [
        f"{_quote_identifier(name)} {'DESC' if descending else 'ASC'} NULLS {'FIRST' if nulls_first else 'LAST'}"
        for name, descending, nulls_first in parse_sort_keys(order_by)
    ]
    clauses = [
        f"SELECT * FROM ({sql}) AS base",
        f"WHERE {where}" if where and where.strip() else "",
        f"ORDER BY {', '.join(sort_exprs)}" if sort_exprs and limit else "",
        f"FETCH FIRST {limit:d} ROWS ONLY" if limit else "",
    ]
    query = " ".join(filter(None, clauses))
    # ORDER BY in a subquery determines which rows are selected but not their output order, so sort again in Spark.
    if limit and not snapshot:
        return sort_rows(read_jdbc(spark, database, query=query), order_by).limit(limit)
    partition = (
        partition
        or _get_comparable_columns(spark, database, query)[:_MAX_SPLIT_COLUMNS]
    )
    if not snapshot:
        return sort_rows(
            materialize(read_jdbc(spark, database, query=query, partition=partition)),
            order_by,
        )
    with _staging_table(spark, database, "", query) as staging_table:
        with Transaction(spark, database) as transaction:
            transaction.execute(
                f"INSERT INTO {quote_table_name(staging_table)} {query}"
            )
        return sort_rows(
            materialize(read_jdbc(spark, database, staging_table, partition=partition)),
            order_by,
        )


def append_jdbc(
    df: DataFrame,
    database: Database,
    table: str,
    atomic: bool = False,
    keys: Sequence[str] = (),
) -> int:
    """Append rows to an existing table, matching columns by name, and return the number inserted.

    A non-atomic append commits per task, so a failed job leaves a partial write and a retried task
    may insert duplicates; it also evaluates ``df`` twice. An ``atomic`` append loads a staging table in
    parallel and inserts one complete attempt of each task in a single statement, so a task that fails,
    even after committing, only has to rewrite its own rows. With ``keys``, rows whose keys already
    exist are skipped, which makes a retry after an unconfirmed commit idempotent.
    """
    if keys and not atomic:
        raise ValueError("Skipping stored keys needs atomic=True")
    if not atomic:
        row_count = df.count()
        _send(df, database, table)
        return row_count

    column_list, (task_col, attempt_col, row_count_col) = _format_column_list(
        df.columns
    ), map(_quote_identifier, attempts.TAGS)
    tag_exprs = ", ".join(
        f"CAST(NULL AS BIGINT) AS {tag}"
        for tag in (task_col, attempt_col, row_count_col)
    )
    schema_query = f"SELECT {column_list}, {tag_exprs} FROM {quote_table_name(table)}"
    with _staging_table(
        df.sparkSession, database, table.rpartition(".")[0], schema_query
    ) as staging_table:
        _send(
            attempts.with_attempts(df.coalesce(database.connections)),
            database,
            staging_table,
        )
        with Transaction(df.sparkSession, database) as transaction:
            counts_query = f"SELECT {task_col}, {attempt_col}, COUNT(*), MAX({row_count_col}) FROM {quote_table_name(staging_table)}"
            complete_attempts = attempts.whole_attempts(
                transaction.fetch(f"{counts_query} GROUP BY {task_col}, {attempt_col}")
            )
            if not complete_attempts:
                return 0
            conditions = [
                f"{attempt_col} IN ({', '.join(map(str, complete_attempts))})",
                *_build_not_exists_conditions(database, table, df.schema, keys),
            ]
            return transaction.execute(
                f"INSERT INTO {quote_table_name(table)} ({column_list})"
                f" SELECT {column_list} FROM {quote_table_name(staging_table)} AS sent WHERE {' AND '.join(conditions)}"
            )


@contextmanager
def trial_table(spark: SparkSession, label: str) -> Iterator[tuple[Database, str]]:
    """Yield a database and a unique table name for a trial run of a job.

    Uses the database configured in ``spark.quotehouse.jdbc.url``, in which case the table is
    kept afterwards. Otherwise creates an in-memory Derby database that is dropped on exit
    and is only visible to executors in local mode.
    """
    table = f"{label}_{uuid.uuid4().hex[:12]}"
    url = spark.conf.get(URL_SETTING, None)
    if url:
        yield Database(url), table
        return
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
    jvm = spark.sparkContext._jvm
    jvm.System.getProperties().putIfAbsent("derby.stream.error.file", os.devnull)
    url = f"jdbc:derby:memory:{table}"
    jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(url), table
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")


def quote_table_name(table: str) -> str:
    """Quote ``table`` or ``schema.table`` for use in a SQL statement."""
    return ".".join(map(_quote_identifier, table.rsplit(".", 1)))


def _get_padding_sensitive_keys(
    database: Database, schema: StructType, keys: Sequence[str]
) -> list[str]:
    """Return the keys that also need a length comparison, because Derby treats ``'a'`` and ``'a '`` as equal."""
    return [
        key
        for key in keys
        if database.is_derby and isinstance(schema[key].dataType, StringType)
    ]


def _build_not_exists_conditions(
    database: Database, table: str, schema: StructType, keys: Sequence[str]
) -> list[str]:
    """Build the condition that excludes ``sent`` rows whose keys are already in ``table``; empty without keys."""
    padded_keys = _get_padding_sensitive_keys(database, schema, keys)
    join_conditions = [
        f"stored.{key} = sent.{key}" for key in map(_quote_identifier, keys)
    ]
    join_conditions += [
        f"LENGTH(stored.{key}) = LENGTH(sent.{key})"
        for key in map(_quote_identifier, padded_keys)
    ]
    return (
        [
            f"NOT EXISTS (SELECT 1 FROM {quote_table_name(table)} AS stored WHERE {' AND '.join(join_conditions)})"
        ]
        if keys
        else []
    )


def _send(df: DataFrame, database: Database, table: str) -> None:
    options = {
        "batchsize": "10000",
        **database.options,
        "numPartitions": str(database.connections),
    }
    df.write.jdbc(
        database.url, quote_table_name(table), mode="append", properties=options
    )


@contextmanager
def _staging_table(
    spark: SparkSession, database: Database, owner: str, shape: str
) -> Iterator[str]:
    """Create an empty table in schema ``owner`` with the columns of the query ``shape``, and drop it on exit."""
    staging_table = ".".join(filter(None, [owner, f"work_{uuid.uuid4().hex}"]))
    with Transaction(spark, database) as transaction:
        transaction.execute(
            f"CREATE TABLE {quote_table_name(staging_table)} AS SELECT * FROM ({shape}) AS shape WITH NO DATA"
        )
    try:
        yield staging_table
    finally:
        with Transaction(spark, database) as transaction:
            transaction.execute(f"DROP TABLE {quote_table_name(staging_table)}")


def _read_catalog_table(
    spark: SparkSession, database: Database, table: str
) -> DataFrame:
    """Read a table through Spark's JDBC catalog, which unlike the plain reader also pushes down sorts and limits.

    The catalog retains its settings once initialized, so the password can be removed from the session config.
    """
    catalog = f"database_{uuid.uuid4().hex}"
    options = {"url": database.url, **_READ_OPTIONS, **database.options}
    catalog_conf = {
        f"spark.sql.catalog.{catalog}.{name}": value for name, value in options.items()
    }
    catalog_conf[f"spark.sql.catalog.{catalog}"] = _TABLE_CATALOG
    try:
        for name, value in catalog_conf.items():
            spark.conf.set(name, value)
        return spark.table(
            ".".join(map(spark_identifier, [catalog, *table.rsplit(".", 1)]))
        )
    finally:
        for name in catalog_conf:
            spark.conf.unset(name)


def _build_range_predicates(
    spark: SparkSession, database: Database, source: str, names: Sequence[str]
) -> list[str] | None:
    columns = list(map(_quote_identifier, names))
    with Transaction(spark, database) as transaction:
        [(row_count,)] = (
            transaction.fetch(f"SELECT COUNT(*) FROM {source}")
            if database.connections > 1
            else [(0,)]
        )
        if row_count < 2:
            return None
        query = jdbc_ranges.quantile_query(
            source, columns, row_count, min(database.connections, row_count)
        )
        types = list(transaction.column_types(query).values())
        boundaries = [
            tuple(map(jdbc_ranges.literal, row, types))
            for row in transaction.fetch(query, as_text=True)
        ]
    return (
        jdbc_ranges.predicates(columns, list(dict.fromkeys(boundaries)))
        if boundaries
        else None
    )


def _get_comparable_columns(
    spark: SparkSession, database: Database, query: str
) -> list[str]:
    """Return the columns that compare exactly. Floats are excluded because their sums can vary between runs."""
    with Transaction(spark, database) as transaction:
        types = transaction.column_types(query)
    exact_types = jdbc_ranges.EXACT_NUMBERS + jdbc_ranges.TIMES + jdbc_ranges.TEXTS
    return [name for name, jdbc_type in types.items() if jdbc_type in exact_types]


def _parse_column_names(columns: Columns) -> list[str]:
    return (
        [name.strip() for name in columns.split(",")]
        if isinstance(columns, str)
        else list(columns)
    )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _format_column_list(names: Iterable[str]) -> str:
    return ", ".join(map(_quote_identifier, names))
