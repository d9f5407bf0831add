"""Test that each query with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tests.plans import only_scalable_plans
from tillhouse.plans.registry import (
    load_expected_sql,
    has_expected_sql,
    discover_queries,
)
from tillhouse.sources.scratch import stage

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_expected_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_expected_sql(name)]


def run_selected_queries(request, spark, folder):
    """Run the queries whose tests use the requesting fixture, concurrently as each is mostly idle."""
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]

    def run_query(name):
        return stage(QUERIES[name](spark, folder))

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in names}


@pytest.fixture(scope="module")
def messy_runs(request, spark, messy_folder):
    with only_scalable_plans(spark):
        return run_selected_queries(request, spark, messy_folder)


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_folder):
    return run_selected_queries(request, spark, empty_folder)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_messy_tables(messy_runs, messy_folder, name):
    assert_matches_sql(messy_runs[name].result(), load_expected_sql(name), messy_folder)


@pytest.mark.parametrize(
    "name",
    [
        "rebuild_warehouse",
        "merge_order_exports",
        "fact_drift_audit",
        "enforce_primary_key",
        "lookup_attributes",
        "split_by_existence",
        "category_growth",
        "refund_audit",
        "off_hours_demand",
        "product_price_history",
        "stream_add_orders",
        "stream_monthly_mart",
        "stream_order_rounds",
    ],
)
def test_query_matches_sql_with_large_table_join_strategy(
    spark, messy_folder, split_joins, name
):
    assert_matches_sql(
        QUERIES[name](spark, messy_folder), load_expected_sql(name), messy_folder
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_messy_tables(messy_runs, name):
    assert messy_runs[name].result().collect()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_empty_tables(empty_runs, empty_folder, name):
    assert_matches_sql(empty_runs[name].result(), load_expected_sql(name), empty_folder)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_empty_tables(empty_runs, name):
    expected_counts = {
        "forecast_hourly_orders": 744,
        "rebuild_after_intake": 6,
        "reclaim_replaced_data": 5,
    }
    assert empty_runs[name].result().count() == expected_counts.get(name, 0)
