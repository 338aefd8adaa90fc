"""Check every job and report that can be expressed in SQL against its DuckDB reference query."""

from __future__ import annotations

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from quotehouse import catalog
from tests import support

QUERIES = catalog.all_queries()
REFERENCE_SQL = {
    name: getattr(
        importlib.import_module(f"{module.__package__}.sql"), name.upper(), None
    )
    for category, module in catalog.QUERY_MODULES.items()
    if category != "models"
    for name in catalog.public_functions(module)
}
CASES = [
    *(
        (name, folder)
        for folder in ("odd", "sample")
        for name, sql in REFERENCE_SQL.items()
        if sql
    ),
    *((name, "empty") for name in QUERIES),
]


@pytest.fixture(scope="module")
def folders(odd_folder, empty_folder) -> dict[str, str]:
    return {
        "odd": odd_folder,
        "empty": empty_folder,
        "sample": support.get_sample_dir("sf0.001"),
    }


@pytest.fixture(scope="module")
def results(
    spark, folders, request
) -> Iterator[dict[tuple[str, str], Future[pa.Table]]]:
    """Run the selected test cases concurrently, since a single query leaves most cores idle."""

    def run_query(name: str, folder: str) -> pa.Table:
        return QUERIES[name](spark, folders[folder]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query_matches_reference(results, folders, name, folder):
    result = results[name, folder].result()
    if REFERENCE_SQL.get(name):
        support.assert_results_equal(
            result, support.run_sql(REFERENCE_SQL[name], folders[folder])
        )
    else:
        assert result.num_rows == 0
    if folder == "odd":
        assert result.num_rows > 0, "the made-up tables don't exercise this query"
