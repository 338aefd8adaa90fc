"""Shared test helpers for Spark sessions, small DataFrames and result comparison."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotehouse import schemas
from quotehouse.session import build_session
from quotehouse.sources import datasets


def create_local_session(shared_dir: Path) -> SparkSession:
    """Create a local session in a time zone with daylight saving time, since no result may depend on the zone."""
    spark = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(shared_dir / "shared"),
            "spark.driver.memory": "6g",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(shared_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(iso_string: str) -> datetime:
    return datetime.fromisoformat(iso_string)


def make_quote(time: datetime | str, asset: str, price: float | None, **others) -> dict:
    """Build a synthetic row for the quote table."""
    time = at(time) if isinstance(time, str) else time
    required_fields = {
        "index": 1,
        "timestamp": time,
        "id": asset,
        "rank": 1,
        "symbol": "SYM",
        "name": "Name",
    }
    return (
        dict.fromkeys(schemas.QUOTE_COLUMNS)
        | required_fields
        | {"priceusd": price}
        | others
    )


def record(asset: str | None, **others) -> dict:
    """Build a synthetic API record using the feed's field names."""
    return {
        "id": asset,
        "rank": "1",
        "symbol": "SYM",
        "name": "Name",
        "priceUsd": "1.5",
        **others,
    }


def make_response(
    request_id: str, time: str, body: str | list | None, status: int | None = 200
) -> dict:
    """Build a synthetic landed API response. A list ``body`` is serialized as a valid payload with those records."""
    payload = json.dumps({"data": body}) if isinstance(body, list) else body
    return {
        "request_id": request_id,
        "fetched_at": at(time),
        "landed_at": at(time),
        "status": status,
        "body": payload,
    }


def make_arrow_table(rows: Iterable[tuple | dict], schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema.toNullable()))


def make_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema.toNullable())


def make_quotes_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.STORED_QUOTE)


def make_responses_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.RESPONSE)


def write_part(
    folder: Path | str, dataset_name: str, rows: Iterable[tuple | dict] | pa.Table
) -> None:
    """Add one Parquet part file to the dataset ``dataset_name`` under ``folder``."""
    path = Path(datasets.get_dataset_path(folder, dataset_name))
    path.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(rows, datasets.SCHEMAS[dataset_name])
    )
    pq.write_table(table, path / f"part-{len(list(path.iterdir())):04d}.parquet")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in datasets.SCHEMAS:
            path = Path(datasets.get_dataset_path(data_dir, name))
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, replacing NaN with the string ``NaN!`` so that it compares equal to itself."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_normalize_nan(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    indexes_floats_last = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(table.schema[i].type)
    )
    return sorted(
        zip(*columns), key=lambda row: [_sort_key(row[i]) for i in indexes_floats_last]
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(df: DataFrame, operator_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over the physical plan nodes whose names start with ``operator_prefix``."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().startswith(operator_prefix):
            total += node.metrics().apply(metric).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def _normalize_nan(value):
    return "NaN!" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(value):
    return (type(value).__name__, 0 if value is None else value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-13)
    return got == wanted
