"""Test idempotency: rerunning a failed or completed job yields the same tables as one clean run."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.building import create_dataframe
from tests.comparison import assert_matches_sql, assert_same_rows, sorted_rows
from tests.stopping import stopped_before
from tillhouse.analytics.marts import VIEWS
from tillhouse.etl import corrections
from tillhouse.etl.loading import LOAD_REJECTS, get_rejects_table
from tillhouse.etl.price_history import PRICE_PERIODS
from tillhouse.etl.summaries import CATEGORY_MONTHS
from tillhouse.intake.records import conflicts_of
from tillhouse.plans import warehousing
from tillhouse.plans.registry import load_expected_sql, discover_queries
from tillhouse.schemas import (
    CATALOG_TABLES,
    OPERATIONAL_TABLES,
    ORDER_HEADERS,
    ORDER_LINES,
    ORDER_TABLES,
    PRODUCT_TYPES,
    PRODUCTS,
    SALES_FACT,
)
from tillhouse.sources.deliveries import delivery_table
from tillhouse.sources.warehouse import Warehouse

QUERIES = discover_queries()


@pytest.mark.parametrize(
    "name, table, successes",
    [
        ("normalize_order_times", ORDER_HEADERS, 1),
        ("quarantine_load_rejects", LOAD_REJECTS, 0),
        ("build_sales_fact", SALES_FACT, 0),
        ("maintain_sales_fact", SALES_FACT, 1),
        ("adopt_orphan_lines", SALES_FACT, 2),
        ("refresh_monthly_mart", CATEGORY_MONTHS, 1),
        ("product_price_history", PRICE_PERIODS, 0),
    ],
)
def test_reruns_after_failure_return_expected_result(
    spark, messy_folder, warehouse, name, table, successes
):
    with stopped_before(table, successes):
        QUERIES[name](spark, messy_folder, warehouse)
    for _ in range(2):
        result_df = QUERIES[name](spark, messy_folder, warehouse)
        assert_matches_sql(result_df, load_expected_sql(name), messy_folder)


@pytest.mark.parametrize(
    "name, stop_at, tables",
    [
        (
            "merge_order_exports",
            ORDER_LINES,
            [*ORDER_TABLES, *map(conflicts_of, ORDER_TABLES)],
        ),
        ("upsert_catalog", PRODUCT_TYPES, CATALOG_TABLES),
        ("rebuild_fact_month", SALES_FACT, [SALES_FACT]),
        ("restate_fact_prices", SALES_FACT, [SALES_FACT]),
    ],
)
def test_tables_after_reruns_match_clean_run(
    spark, messy_folder, warehouse, name, stop_at, tables
):
    reference_warehouse = Warehouse.scratch(spark)
    QUERIES[name](spark, messy_folder, reference_warehouse)
    with stopped_before(stop_at, after_successes=1):
        QUERIES[name](spark, messy_folder, warehouse)
    for _ in range(2):
        QUERIES[name](spark, messy_folder, warehouse)
    for table in tables:
        assert not reference_warehouse.read(table).isEmpty()
        assert_same_rows(warehouse.read(table), reference_warehouse.read(table))


def test_rebuild_accounts_for_all_input_lines_and_preserves_unrelated_tables(
    spark, messy_folder, messy_rows, warehouse
):
    spark.range(3).write.saveAsTable(warehouse.qualified("staff"))
    with stopped_before(PRODUCTS):
        warehousing.rebuild_warehouse(spark, messy_folder, warehouse)
    result_df = warehousing.rebuild_warehouse(spark, messy_folder, warehouse)

    assert_matches_sql(result_df, load_expected_sql("rebuild_warehouse"), messy_folder)
    for table in OPERATIONAL_TABLES:
        raw_lines = messy_rows[delivery_table(table)]
        skipped = [
            n for _, n, line in raw_lines if n == 1 or line in ("", "\r", b"", b"\r")
        ]
        processed_count = (
            warehouse.read(table).count()
            + warehouse.read(get_rejects_table(table)).count()
        )
        assert processed_count + len(skipped) == len(raw_lines)
    rejected_df = warehouse.read(get_rejects_table(ORDER_LINES)).select(
        "file_name", "line_no", "line_text"
    )
    assert set(sorted_rows(rejected_df)) < set(messy_rows[delivery_table(ORDER_LINES)])
    assert not any(warehouse.read_view(view).isEmpty() for view in VIEWS)
    assert spark.table(warehouse.qualified("staff")).count() == 3


def test_restatement_includes_start_date_and_does_not_rewrite_earlier_partitions(
    spark, small_warehouse
):
    prices_df = create_dataframe(
        spark, "product_id STRING, price DECIMAL(12,2)", [("t1_s", Decimal(11))]
    )
    corrections.restate_fact_prices(
        small_warehouse, prices_df, since=dt.date(2015, 1, 5)
    )
    restated_df = small_warehouse.read(SALES_FACT).filter("product_id = 't1_s'")
    assert_same_rows(restated_df.select("line_id", "price"), [(1, 10), (4, 11)])

    earlier_partitions = [0, 201501, 201503]
    original_files = set(
        small_warehouse.read(SALES_FACT, earlier_partitions).inputFiles()
    )
    corrections.restate_fact_prices(
        small_warehouse, prices_df, since=dt.date(2015, 4, 1)
    )
    assert (
        set(small_warehouse.read(SALES_FACT, earlier_partitions).inputFiles())
        == original_files
    )


def test_month_rebuild_rejects_invalid_month(warehouse):
    with pytest.raises(ValueError, match="no month 101"):
        corrections.rebuild_fact_month(warehouse, month=101, year=2014)
