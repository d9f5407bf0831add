"""Queries that load, build and correct the warehouse's tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.revenue import control_totals
from tillhouse.etl import corrections, loading, merging, price_history
from tillhouse.operators.joins import join_order_lines
from tillhouse.plans.inputs import MONTH, YEAR, Inputs, Source
from tillhouse.schemas import (
    CATALOG_TABLES,
    OPERATIONAL_TABLES,
    ORDER_HEADERS,
    ORDER_LINES,
    ORDER_TABLES,
    PRODUCT_TYPES,
    PRODUCTS,
    SALES_FACT,
    Table,
)
from tillhouse.sources.warehouse import Warehouse

PRICES_VALID_SINCE = dt.date(2015, 7, 1)


def rebuild_warehouse(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild tables, fact and marts from the four CSV deliveries and return monthly totals."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse)
    loading.rebuild_warehouse(warehouse, inputs.deliveries(*OPERATIONAL_TABLES))
    return control_totals(warehouse.read(SALES_FACT))


def load_products_csv(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the products table from its CSV delivery and return it."""
    return _load_table_csv(Inputs(spark, source), warehouse, PRODUCTS)


def load_product_types_csv(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the product types table from its quoted Windows-1252 delivery and return it."""
    return _load_table_csv(Inputs(spark, source), warehouse, PRODUCT_TYPES)


def load_order_headers_csv(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the order headers table from POS exports, normalizing times, and return it."""
    return _load_table_csv(Inputs(spark, source), warehouse, ORDER_HEADERS)


def load_order_lines_csv(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the order lines table from POS exports and return it."""
    return _load_table_csv(Inputs(spark, source), warehouse, ORDER_LINES)


def quarantine_load_rejects(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return CSV lines that violate a primary key, with the reason and the line loaded instead."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse)
    loading.quarantine_load_rejects(warehouse, inputs.deliveries(*OPERATIONAL_TABLES))
    return warehouse.read(loading.LOAD_REJECTS).drop("line_text")


def normalize_order_times(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Normalize stored order times to HH:mm:ss or null and return the order headers."""
    warehouse = Inputs(spark, source).stock(warehouse, ORDER_HEADERS)
    loading.rewrite_order_times(warehouse)
    return warehouse.read(ORDER_HEADERS)


def build_sales_fact(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the sales fact table from the four operational tables and return it."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse)
    inputs.store_fact(warehouse)
    return warehouse.read(SALES_FACT).drop("arrival_id")


def merge_order_exports(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge overlapping POS exports into the order tables and return each line's outcome."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse, *ORDER_TABLES)
    outcomes = merging.merge_order_exports(warehouse, inputs.deliveries(*ORDER_TABLES))
    return merging.merged_line_report(warehouse, outcomes[ORDER_LINES])


def rebuild_fact_month(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    month: int = MONTH,
    year: int = YEAR,
) -> DataFrame:
    """Merge late exports, rebuild one monthly fact partition and report all months before/after."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse, *OPERATIONAL_TABLES, SALES_FACT)
    merging.merge_order_exports(warehouse, inputs.deliveries(*ORDER_TABLES))
    return corrections.rebuild_fact_month(warehouse, month, year)


def upsert_catalog(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert a new release of products and product types and return each product's outcome."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse, *CATALOG_TABLES)
    return merging.upsert_catalog(warehouse, inputs.deliveries(*CATALOG_TABLES))


def restate_fact_prices(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    since: dt.date = PRICES_VALID_SINCE,
) -> DataFrame:
    """Restate fact table prices from `since` onward and return the effect on monthly revenue."""
    inputs = Inputs(spark, source)
    prices_df = loading.sift_delivery(PRODUCTS, inputs.delivery(PRODUCTS)).loaded
    return corrections.restate_fact_prices(
        inputs.stock(warehouse, SALES_FACT), prices_df, since
    )


def product_price_history(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store all dated price lists and return each order line priced as of its order date."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse)
    price_history.apply_releases(warehouse, inputs.read(price_history.RELEASE_DELIVERY))
    sales_df = join_order_lines(inputs.headers, inputs.lines)
    sales_df = sales_df.select(
        "line_id", "order_id", "order_date", "product_id", "quantity"
    )
    return price_history.price_as_of(
        sales_df, warehouse.read(price_history.PRICE_PERIODS)
    )


def _load_table_csv(
    inputs: Inputs, warehouse: Warehouse | None, table: Table
) -> DataFrame:
    warehouse = (
        inputs.stock_to_change(warehouse)
        if table in ORDER_TABLES
        else inputs.stock(warehouse)
    )
    loading.load_tables(warehouse, inputs.deliveries(table))
    return warehouse.read(table)
