"""Test the sales fact and marts on the small dataset against hand-calculated results."""

import pytest

from tests.comparison import assert_same_rows, sorted_rows
from tillhouse.analytics import marts
from tillhouse.etl.fact import sales_fact
from tillhouse.plans import hypotheses, quality, sales
from tillhouse.plans.inputs import Inputs


@pytest.fixture(scope="module")
def fact(spark, small_folder):
    return Inputs(spark, small_folder).fact


def line_ids_where(fact, condition):
    return [
        line_id for (line_id,) in sorted_rows(fact.filter(condition).select("line_id"))
    ]


def test_fact_keeps_unknown_products_and_excludes_orphan_lines(fact):
    assert line_ids_where(fact, "true") == list(range(1, 13))
    assert line_ids_where(fact, "name IS NULL") == [11, 12]
    assert line_ids_where(fact, "price IS NULL") == [12]


def test_fact_derived_columns(fact):
    assert line_ids_where(fact, "season = 'winter'") == [1, 2, 3, 4, 8, 9]
    assert line_ids_where(fact, "season = 'autumn'") == [7, 10]
    assert line_ids_where(fact, "working_hours = 0") == [1, 9, 10]
    assert line_ids_where(fact, "has_keyword = 1") == [1, 2, 4, 5, 10]
    assert line_ids_where(fact, "has_keyword IS NULL OR working_hours IS NULL") == []


def test_fact_supports_custom_keyword(spark, small_folder):
    fact_df = sales_fact(*Inputs(spark, small_folder).tables, keyword="HAM")
    assert line_ids_where(fact_df, "has_keyword = 1") == [3, 9]


@pytest.mark.parametrize(
    "month, revenue", [(1, 117.75), (6, 86), (12, 77.85), (2, None), (13, None)]
)
def test_monthly_revenue_counts_working_hours_only(spark, small_folder, month, revenue):
    assert sorted_rows(sales.monthly_revenue(spark, small_folder, month, 2015)) == [
        (revenue,)
    ]


def test_keyword_shares_are_sorted_by_month(fact):
    assert marts.count_keyword_types(fact).first() == (2,)
    assert marts.keyword_share_by_month(fact).collect() == [
        (None, None, 100, 0),
        (2015, 1, 70, 30),
        (2015, 3, 100, 0),
        (2015, 6, 0, 100),
        (2015, 9, 0, 100),
        (2015, 12, 0, 100),
    ]


def test_busiest_times_count_lines_and_orders(spark, small_folder):
    hypotheses.busiest_times(spark, small_folder)
    assert spark.table("busiest_times").collect() == [
        (None, None, "Other", 1, 1),
        (1, 9, "Other", 1, 1),
        (1, 15, "Other", 1, 1),
        (2, 10, "Other", 1, 1),
        (2, 14, "Lunch", 2, 1),
        (3, 20, "Dinner", 3, 1),
        (3, 21, "Other", 1, 1),
        (5, 23, "Other", 2, 2),
    ]


def test_top_sellers_break_cutoff_ties_by_name(fact):
    assert marts.seasonal_top_products(fact).collect() == [
        ("Alpha", "winter", 7),
        ("Bravo", "winter", 6),
        ("Charlie", "autumn", 1),
        ("Charlie", "spring", 2),
        ("Delta", "summer", 4),
        ("Echo", "autumn", 5),
    ]


def test_mean_price_is_not_weighted_by_quantity(fact):
    assert_same_rows(
        marts.price_quantity(fact),
        [
            ("Alpha", 13.5, 7),
            ("Bravo", 12.25, 6),
            ("Charlie", 16.0, 3),
            ("Delta", 18.75, 4),
            ("Echo", 9.5, 5),
            ("Foxtrot", 25.95, 3),
            (None, 11.0, 2),
        ],
    )


def test_primary_coefficient_is_scaled_pearson_correlation(spark, small_folder):
    result = hypotheses.price_quantity_correlation(spark, small_folder).first()
    assert tuple(result) == pytest.approx((7, -0.281896, -0.328878), abs=1e-6)


def test_published_views_match_query_results(spark, small_folder, small_warehouse):
    for name in marts.VIEWS:
        query = getattr(hypotheses, name)
        assert_same_rows(small_warehouse.read_view(name), query(spark, small_folder))
    report = tuple(marts.hypothesis_report(small_warehouse).first())
    assert report == (
        2,
        100,
        20,
        "Dinner",
        "Alpha",
        "winter",
        pytest.approx(-0.281896, abs=1e-6),
    )


def test_reports_match_for_warehouse_and_folder_sources(
    spark, small_folder, small_warehouse
):
    for query in (sales.monthly_revenue, sales.revenue_by_month, sales.sales_cube):
        assert_same_rows(query(spark, small_warehouse), query(spark, small_folder))
    with pytest.raises(LookupError, match="incoming_lines"):
        quality.lookup_attributes(spark, small_warehouse)
