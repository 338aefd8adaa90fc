from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from quotehouse.sources import datasets
from tests import odd_tables, support


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = support.create_local_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Create a data directory of small synthetic tables that cover edge cases."""
    data_dir = tmp_path_factory.mktemp("odd")
    for table_name, rows in odd_tables.build().items():
        support.write_part(data_dir, table_name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in datasets.SCHEMAS:
        support.write_part(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def any_session(spark, request) -> SparkSession:
    """Return a new session, parametrized with ANSI mode enabled and disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session
