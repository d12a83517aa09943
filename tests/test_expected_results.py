"""Compare every deterministic query with its DuckDB reference SQL on sample, edge-case and empty inputs."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files

import pytest

from playlake.expected import load_expected_sql
from playlake.registry import QUERIES
from tests.comparison import assert_same_table, run_duckdb_query

QUERY_PACKAGES = {
    name: query.__module__.split(".")[1] for name, query in QUERIES.items()
}
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (files(f"playlake.{QUERY_PACKAGES[name]}") / "sql" / f"{name}.sql").is_file()
]


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for name, query in QUERIES.items()
            if name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, results, data_dir):
    expected = run_duckdb_query(data_dir, load_expected_sql(QUERY_PACKAGES[name], name))
    assert_same_table(results[name].result(), expected)
