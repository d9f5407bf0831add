"""Test sales and audit reports on the small dataset against hand-calculated results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.building import create_dataframe
from tests.comparison import assert_same_rows
from tillhouse.analytics import audits
from tillhouse.plans.inputs import Inputs
from tillhouse.plans.registry import discover_queries
from tillhouse.schemas import ORDER_HEADERS, ORDER_LINES

JANUARY_4 = dt.date(2015, 1, 4)
JANUARY_5 = dt.date(2015, 1, 5)
DECEMBER_31 = dt.date(2015, 12, 31)

# Maps each report name to a filter condition followed by the expected matching rows.
EXPECTED_RESULTS = {
    "revenue_by_month": (
        "order_month IN (1, 6, 12)",
        (2015, 1, 117.75, 10.0, 4, 0, 117.75),
        (2015, 6, 86.0, None, 3, 1, 235.75),
        (2015, 12, 77.85, 36.75, 2, 0, 361.1),
    ),
    "daily_revenue_trend": (
        "dayofyear(order_date) IN (3, 5, 11, 12)",
        (JANUARY_5, 117.75, 117.75 / 2, 117.75, None),
        (dt.date(2015, 1, 11), 0.0, 117.75 / 7, 117.75, 0.0),
        (dt.date(2015, 1, 12), 0.0, 0.0, 117.75, -117.75),
    ),
    "category_growth": (
        "order_month IN (3, 6)",
        ("Veggie", 2015, 3, 32.0, 100.0, None, None),
        ("Supreme", 2015, 6, 75.0, 7500 / 86, None, None),
        (None, 2015, 6, 11.0, 1100 / 86, None, None),
    ),
    "product_revenue_classes": (
        "revenue_rank > 5",
        ("t2_m", 36.75, 6, 28135 / 361.1, "A"),
        ("t3_m", 32.0, 7, 31810 / 361.1, "B"),
        ("t9_s", 11.0, 8, 35010 / 361.1, "C"),
    ),
    "order_totals": (
        "order_id IN (3, 5, 10)",
        (3, JANUARY_5, 2, 2, 7, 76.75, 1, "t1_s"),
        (5, dt.date(2015, 6, 30), 3, 3, 6, 86.0, 0, "t4_l"),
        (10, dt.date(2015, 2, 28), 0, 0, None, None, 0, None),
    ),
    "sales_cube": (
        "grouping_level IN (3, 7) AND coalesce(category, 'Veggie') = 'Veggie'",
        (3, "Veggie", None, None, 5, 5, 10, 139.0),
        (3, None, None, None, 2, 1, 2, 11.0),
        (7, None, None, None, 12, 9, 30, 423.85),
    ),
    "basket_size_distribution": (
        "units NOT IN (1, 2)",
        ("Lunch", 7, 1, 100.0, 100.0),
        ("Dinner", 6, 1, 100.0, 100.0),
        ("Other", 0, 1, 12.5, 12.5),
        ("Other", 3, 2, 25.0, 87.5),
        ("Other", 5, 1, 12.5, 100.0),
    ),
    "daily_peak_load": (
        "day(order_date) IN (5, 31)",
        (JANUARY_5, "14:59:59", 7, 1, 9),
        (DECEMBER_31, "23:00:01", 6, 2, 6),
    ),
    "off_hours_demand": (
        "true",
        ("stored_order", 9, 1, 1, 10.0),
        ("stored_order", 23, 1, 1, 36.75),
    ),
    "unusual_sales_days": (
        "dayofyear(order_date) IN (5, 6)",
        (JANUARY_5, 2, 0.0, 0.0, "high"),
        (dt.date(2015, 1, 6), 0, 0.0, 0.0, "normal"),
    ),
    "top_products_by_category_month": (
        "order_month IN (6, 12)",
        ("Supreme", 2015, 6, 1, "t4_l", 4),
        ("Classic", 2015, 12, 1, "t2_m", 3),
        ("Classic", 2015, 12, 2, "t6_xl", 3),
    ),
    "product_sales_gaps": (
        "selling_days > 1",
        ("t1_s", 2, JANUARY_4, JANUARY_5, 2, 0, 360),
        ("t2_m", 2, JANUARY_5, DECEMBER_31, 1, 359, 0),
    ),
    "integrity_audit": (
        "failed_rows > 0",
        ("line_without_header", 13, 1),
        ("line_unknown_product", 13, 1),
        ("order_without_lines", 10, 1),
        ("order_null_date", 10, 1),
        ("order_bad_time", 10, 1),
        ("order_outside_hours", 10, 3),
        ("product_unknown_type", 8, 1),
    ),
    "unknown_product_report": ("true", ("ghost", 1, 2, 0, None)),
}


@pytest.fixture
def colliding_hashes(monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *cols: F.hash(*cols).cast("bigint") * 0)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_results(spark, small_folder, name):
    condition, *expected = EXPECTED_RESULTS[name]
    assert_same_rows(
        discover_queries()[name](spark, small_folder).filter(condition), expected
    )


def test_order_id_gaps_count_orphan_lines_in_each_gap(spark):
    headers_df = create_dataframe(spark, "order_id BIGINT", zip([1, 2, 6, 8]))
    lines_df = create_dataframe(spark, "order_id BIGINT", zip([0, 2, 3, 3, 5, 9, None]))
    assert_same_rows(
        audits.order_id_gaps(headers_df, lines_df), [(3, 5, 3, 3, 2), (7, 7, 1, 0, 0)]
    )


def test_refunds_are_reconciled_against_sales_in_same_order(spark, small_folder):
    inputs = Inputs(spark, small_folder)
    quantities = [(1, 3), (1, -1), (2, 2), (2, -2), (3, -1), (4, 5)]
    lines = [
        (n, order_id, "t1_s", quantity)
        for n, (order_id, quantity) in enumerate(quantities)
    ]
    audit_df = audits.refund_audit(
        inputs.headers, create_dataframe(spark, ORDER_LINES, lines), inputs.products
    )
    assert_same_rows(
        audit_df.select("order_id", "returned_value", "verdict"),
        [(1, 10.0, "partial"), (2, 20.0, "voided"), (3, 10.0, "unbacked")],
    )


def test_duplicate_order_detection_is_exact_despite_hash_collisions(
    spark, colliding_hashes
):
    codes = ["a", "A", "a", "b", "a"]
    headers = [(n, JANUARY_4, f"12:{n // 2}:{n % 2 * 30 + n // 4}") for n in range(5)]
    lines_df = create_dataframe(
        spark, ORDER_LINES, [(n, n, code, 1) for n, code in enumerate(codes)]
    )
    duplicates_df = audits.double_entered_orders(
        create_dataframe(spark, ORDER_HEADERS, headers), lines_df
    )
    assert_same_rows(duplicates_df, [(2, 0, JANUARY_4, 60, 1)])


def test_drift_detection_is_exact_despite_hash_collisions(
    spark, small_folder, colliding_hashes
):
    existing_df = Inputs(spark, small_folder).fact
    rebuilt_df = existing_df.filter("line_id != 1").replace(
        {"Echo": "echo", "Chicken": None}
    )
    assert_same_rows(
        audits.fact_drift(existing_df, rebuilt_df).select(
            "line_id", "drift", "changed_columns"
        ),
        [(1, "surplus", None), (7, "changed", "category,name")],
    )
