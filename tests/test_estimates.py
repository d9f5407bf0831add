"""Compare sketches, samples and iterative algorithms against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparison import run_duckdb_query, sorted_rows
from tillhouse.analytics import estimates
from tillhouse.plans import modelling, sales
from tillhouse.plans.inputs import Inputs
from tillhouse.plans.registry import load_expected_sql

SOLD_LINES_SQL = f"({load_expected_sql('_sold')})"


@pytest.fixture(params=["messy_folder", "larger_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_order_reach_is_within_five_percent(spark, folder):
    level_columns = {
        "product": "product_id",
        "recipe": "product_type_id",
        "category": "category",
    }
    exact_counts = {
        (level, member): counts
        for level, column in {**level_columns, "all": "NULL::TEXT"}.items()
        for member, *counts in run_duckdb_query(
            folder,
            f"SELECT {column}, count(*), count(DISTINCT order_id) FROM {SOLD_LINES_SQL} GROUP BY 1",
        )
    }
    approx_rows = modelling.approx_order_reach(spark, folder).collect()
    assert Counter(row[:2] for row in approx_rows) == Counter(exact_counts.keys())
    for level, member, line_count, estimate in approx_rows:
        exact_line_count, exact_order_count = exact_counts[level, member]
        assert (line_count, estimate) == (
            exact_line_count,
            pytest.approx(exact_order_count, rel=0.05, abs=2),
        )


def test_merged_sketches_do_not_double_count_orders(spark, messy_folder):
    inputs = Inputs(spark, messy_folder)
    splits = (
        inputs.sold_lines.filter(predicate)
        for predicate in ("line_id < 450", "line_id >= 450")
    )
    first_df, second_df = map(estimates.product_reach_sketches, splits)
    merged_df = estimates.order_reach(
        first_df.union(second_df), inputs.products, inputs.product_types
    )
    assert sorted_rows(merged_df) == sorted_rows(
        modelling.approx_order_reach(spark, messy_folder)
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    values_by_month = defaultdict(list)
    for *month, value in run_duckdb_query(
        folder,
        f"""SELECT order_year, order_month, sum(amount)::DOUBLE AS total FROM {SOLD_LINES_SQL}
            WHERE order_date IS NOT NULL AND amount IS NOT NULL
            GROUP BY order_year, order_month, order_id ORDER BY total""",
    ):
        values_by_month[tuple(month)].append(value)
    quantiles = sorted_rows(modelling.approx_order_value_quantiles(spark, folder))
    expected_keys = [
        (*month, percentile)
        for month in sorted(values_by_month)
        for percentile in (25, 50, 75, 90, 99)
    ]
    assert [row[:3] for row in quantiles] == expected_keys
    for year, month, percentile, count, value in quantiles:
        sorted_values = values_by_month[year, month]
        rank = count * percentile / 100
        tolerance = 1 + count / 1000
        assert count == len(sorted_values) and value in sorted_values
        assert (
            bisect_left(sorted_values, value) - tolerance
            <= rank
            <= bisect_right(sorted_values, value) + tolerance
        )


def test_sample_is_stratified_by_month_and_contains_complete_orders(spark, folder):
    orders = {
        order_id: rest
        for order_id, *rest in run_duckdb_query(
            folder,
            """SELECT order_id, year(order_date), month(order_date), count(line_id),
                      coalesce(sum(quantity), 0)
               FROM order_headers LEFT JOIN order_lines USING (order_id) GROUP BY ALL""",
        )
    }
    stratum_sizes = Counter((year, month) for year, month, *_ in orders.values())
    sample = modelling.sample_orders_by_month(spark, folder).collect()
    sample_sizes = Counter((row.order_year, row.order_month) for row in set(sample))
    assert sample_sizes == {
        month: math.ceil(size / 100) for month, size in stratum_sizes.items()
    }
    for order_id, year, month, weight, line_count, units in sample:
        assert orders[order_id] == [year, month, line_count, units]
        assert weight == stratum_sizes[year, month] / sample_sizes[year, month]


def test_centrality_matches_direct_pagerank_solution(spark, folder):
    baskets_sql = f"({load_expected_sql('_baskets')})"
    edges = run_duckdb_query(
        folder,
        f"""SELECT a.recipe, b.recipe, count(*) FROM {baskets_sql} a JOIN {baskets_sql} b USING (order_id)
            WHERE a.recipe <> b.recipe GROUP BY ALL""",
    )
    node_index = {
        recipe: index
        for index, recipe in enumerate(sorted({edge[0] for edge in edges}))
    }
    num_nodes = len(node_index)
    weights = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] = weight
    coefficients = np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0)
    recipes, degrees, centrality = zip(
        *sorted_rows(sales.recipe_centrality(spark, folder))
    )
    assert (recipes, degrees) == (tuple(node_index), tuple((weights > 0).sum(axis=0)))
    assert (
        np.abs(
            centrality
            - np.linalg.solve(coefficients, np.full(num_nodes, 0.15 / num_nodes))
        ).sum()
        < 1e-10
    )
