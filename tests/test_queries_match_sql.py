"""Verify that each query matches its DuckDB reference SQL in columns, types and rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tallymill.queries import usage_sql
from tallymill.queries.catalog import get_all_queries
from tests.support.compare import assert_tables_equal, run_sql
from tests.support.rows import write_inputs
from tests.support.scale import as_if_large

QUERIES = get_all_queries()


def _get_sql_statement(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


SQL_STATEMENTS = {
    name: statement for name in QUERIES if (statement := _get_sql_statement(name))
}
SQL_STATEMENTS["approx_busiest_wallets"] = usage_sql.BUSIEST_WALLETS


class QueryComparisonBase:
    """Compare queries with their reference SQL on the tables in a subclass's `folder` fixture."""

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, folder):
        """Submit the selected queries concurrently, since a single query leaves most cores idle."""
        selected_tests = [item for item in request.session.items if item.cls is cls]
        pool = ThreadPoolExecutor(4)
        yield {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in (item.callspec.params["name"] for item in selected_tests)
        }
        pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("name", SQL_STATEMENTS)
    def test_matches_sql(self, results, folder, name):
        assert_tables_equal(
            results[name].result(), run_sql(SQL_STATEMENTS[name], folder)
        )


class TestOnSampleTables(QueryComparisonBase):
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, small_folder):
        return small_folder


class TestOnAwkwardTables(QueryComparisonBase):
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, spark, awkward_folder):
        with as_if_large(spark):
            yield awkward_folder


class TestOnEmptyTables(QueryComparisonBase):
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, tmp_path_factory):
        return write_inputs(tmp_path_factory.mktemp("empty"))

    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if name not in SQL_STATEMENTS]
    )
    def test_query_without_reference_sql_reports_no_records(self, results, name):
        actual = results[name].result()
        if name == "weekly_report_manifest":
            assert actual["records"].to_pylist() == [0] * 9
        else:
            assert actual.num_rows == 0
