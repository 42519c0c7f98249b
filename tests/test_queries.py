"""Check that each query with DuckDB reference SQL returns exactly the same rows as that SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledger_sync.cli import discover_queries
from tests.awkward_tables import generate_edge_case_tables
from tests.support import to_multiset, run_sql, write_tables

QUERIES = discover_queries()


def get_duckdb_sql(name: str) -> str | None:
    package = QUERIES[name].__module__.removesuffix(".queries")
    if importlib.util.find_spec(f"{package}.duckdb_sql") is None:
        return None
    return getattr(importlib.import_module(f"{package}.duckdb_sql"), name.upper(), None)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.01")
    tables = generate_edge_case_tables(seed=1) if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Return a future per selected query. Queries run concurrently because they mostly wait on small Spark jobs."""

    def run_query(name: str):
        df = QUERIES[name](spark, folder)
        return df.columns, df.collect()

    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name) for name in QUERIES if name in selected
        }


@pytest.mark.parametrize("name", [name for name in QUERIES if get_duckdb_sql(name)])
def test_query_matches_reference_sql(results, folder, name):
    columns, rows = results[name].result()
    expected_columns, expected_rows = run_sql(folder, get_duckdb_sql(name))
    assert columns == expected_columns
    assert to_multiset(rows) == to_multiset(expected_rows)


@pytest.mark.parametrize("name", [name for name in QUERIES if not get_duckdb_sql(name)])
def test_query_without_reference_sql_returns_no_duplicates_or_nans(results, name):
    """Smoke test only; the accuracy of these queries is tested separately."""
    _, rows = results[name].result()
    assert len(set(rows)) == len(rows)
    assert all(value == value for row in rows for value in row)
