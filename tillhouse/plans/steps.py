"""Queries that each run a single pipeline step over a full table.

They expose the row-level output of each rule, which helps when debugging an unexpected total.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.analytics import marts
from tillhouse.etl import fact
from tillhouse.etl.loading import parse_delivery, replace_tables
from tillhouse.functions import amounts, clock, conditions, dates, draws
from tillhouse.functions.text import KEYWORD
from tillhouse.intake import checks, orders
from tillhouse.operators import joins, keys, numbering, reports
from tillhouse.operators.reports import BEST_SELLERS
from tillhouse.plans.inputs import MONTH, YEAR, Inputs, Source
from tillhouse.schemas import (
    OPERATIONAL_TABLES,
    ORDER_LINES,
    PRODUCT_TYPES,
    SALES_FACT,
    Table,
)
from tillhouse.sources.scratch import stage
from tillhouse.sources.warehouse import Batch, Warehouse, cluster_by_month

PRODUCT_DAYS = Table(
    "product_days",
    "order_date DATE, product_id STRING, units BIGINT",
    key=("order_date", "product_id"),
    month_of="order_date",
)
LINE_ARCHIVE = Table("line_archive", ORDER_LINES.ddl)


# Reading and writing


def load_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Parse every data row of the order line exports into typed columns, without key validation."""
    raw_lines = Inputs(spark, source).delivery(ORDER_LINES)
    return parse_delivery(ORDER_LINES, raw_lines).drop("line_text")


def load_quoted_csv(spark: SparkSession, source: Source) -> DataFrame:
    """Decode and unquote every data row of the recipe file, without key validation."""
    raw_lines = Inputs(spark, source).delivery(PRODUCT_TYPES)
    return parse_delivery(PRODUCT_TYPES, raw_lines).drop("line_text")


def create_tables(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the four operational tables from the source and return their stored row counts."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse)
    replace_tables(
        warehouse, {table: inputs.read(table) for table in OPERATIONAL_TABLES}
    )
    return reports.union_all(
        warehouse.read(table).agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in OPERATIONAL_TABLES
    )


def materialize(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite and return the table of units sold per day and product."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse)
    daily_units = inputs.sold_lines.groupBy(*PRODUCT_DAYS.key).agg(
        F.sum("quantity").alias("units")
    )
    warehouse.replace({PRODUCT_DAYS: cluster_by_month(daily_units, PRODUCT_DAYS)})
    return warehouse.read(PRODUCT_DAYS)


def append_rows(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append stored and incoming lines to the archive table without validation, and return it."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse)
    warehouse.append({LINE_ARCHIVE: inputs.lines}, Batch("stored"))
    warehouse.append({LINE_ARCHIVE: inputs.incoming_lines}, Batch("incoming"))
    return warehouse.read(LINE_ARCHIVE)


def publish_view(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the marts to the catalog and read `busiest_times` by name, as a client would."""
    warehouse = Inputs(spark, source).stock(warehouse, SALES_FACT)
    marts.publish_marts(warehouse)
    return warehouse.read_view("busiest_times")


# Row-level transformations


def parse_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's raw and parsed time."""
    parsed_time = clock.parse_time("order_time").alias("parsed_time")
    return Inputs(spark, source).headers.select("order_id", "order_time", parsed_time)


def hour_of_day(spark: SparkSession, source: Source) -> DataFrame:
    """Add the hour of day to each order."""
    headers = Inputs(spark, source).normalized_headers
    return headers.withColumn("order_hour", clock.hour_of_day("order_time"))


def day_part(spark: SparkSession, source: Source) -> DataFrame:
    """Add the meal period to each order."""
    headers = Inputs(spark, source).normalized_headers
    return headers.withColumn("time_period", clock.day_part("order_time"))


def working_hours_flag(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each order was placed during working hours."""
    headers = Inputs(spark, source).normalized_headers
    return headers.withColumn("working_hours", clock.working_hours_flag("order_time"))


def season(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's date and season."""
    headers = Inputs(spark, source).headers
    return headers.select(
        "order_id", "order_date", dates.season("order_date").alias("season")
    )


def calendar_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's year, month and weekday."""
    return Inputs(spark, source).headers.select("order_id", *dates.calendar_parts())


def keyword_flag(
    spark: SparkSession, source: Source, keyword: str = KEYWORD
) -> DataFrame:
    """Return each line's recipe and whether its ingredients contain the keyword."""
    inputs = Inputs(spark, source)
    enriched_lines = fact.enrich_lines(
        inputs.lines, inputs.products, inputs.product_types, keyword
    )
    return enriched_lines.select("line_id", "product_type_id", "has_keyword")


def line_amount(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each line's amount as price times quantity."""
    inputs = Inputs(spark, source)
    amount = amounts.line_amount().cast("double").alias("amount")
    return joins.join_products(inputs.lines, inputs.products).select("line_id", amount)


def conditional_value(spark: SparkSession, source: Source) -> DataFrame:
    """Label lines with a positive quantity `sale`, and all others (including null) `adjustment`."""
    kind = conditions.conditional_value(col("quantity") > 0, "sale", "adjustment")
    return Inputs(spark, source).lines.select("line_id", "quantity", kind.alias("kind"))


def add_order_timestamps(spark: SparkSession, source: Source) -> DataFrame:
    """Derive the date and time for a new order from each incoming line's `entered_at`."""
    timestamped_lines = checks.with_order_timestamp(
        Inputs(spark, source).incoming_lines, "entered_at"
    )
    return timestamped_lines.select("arrival_id", "order_date", "order_time")


def generate_random_quantities(
    spark: SparkSession, source: Source, seed: int = draws.SEED
) -> DataFrame:
    """Generate a reproducible random test quantity for each line id."""
    quantity = draws.random_quantity("line_id", seed).alias("quantity")
    return Inputs(spark, source).lines.select("line_id", quantity)


# Building the fact table


def join_order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join order lines to their headers."""
    inputs = Inputs(spark, source)
    return joins.join_order_lines(inputs.normalized_headers, inputs.lines)


def join_products(spark: SparkSession, source: Source) -> DataFrame:
    """Left join order lines to their products."""
    inputs = Inputs(spark, source)
    return joins.join_products(inputs.lines, inputs.products)


def join_product_types(spark: SparkSession, source: Source) -> DataFrame:
    """Left join order lines to their products and recipes."""
    inputs = Inputs(spark, source)
    return joins.join_product_types(join_products(spark, source), inputs.product_types)


def project_fact(spark: SparkSession, source: Source) -> DataFrame:
    """Select the fact table's twelve source columns, excluding derived columns."""
    inputs = Inputs(spark, source)
    priced_lines = joins.join_products(join_order_lines(spark, source), inputs.products)
    return fact.project_fact(
        joins.join_product_types(priced_lines, inputs.product_types)
    )


# Reporting


def filter_month(
    spark: SparkSession, source: Source, month: int = MONTH, year: int = YEAR
) -> DataFrame:
    """Return the lines sold in one calendar month."""
    inputs = Inputs(spark, source)
    return fact.sold_lines(
        *fact.filter_to_month(inputs.headers, inputs.lines, month, year)
    )


def filter_working_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lines sold during working hours."""
    inputs = Inputs(spark, source)
    return reports.filter_flag(
        fact.sold_lines(inputs.headers, inputs.lines), "working_hours"
    )


def sort_orders_chronologically(spark: SparkSession, source: Source) -> DataFrame:
    """Sort all orders by date, time and id, with nulls first."""
    headers = Inputs(spark, source).normalized_headers
    return reports.sort_report(headers, ["order_date", "order_time", "order_id"])


def get_top_sellers(
    spark: SparkSession, source: Source, k: int = BEST_SELLERS
) -> DataFrame:
    """Return the top `k` menu items by units sold."""
    return reports.top_groups(Inputs(spark, source).fact, k=k)


def filter_top_seller_lines(
    spark: SparkSession, source: Source, k: int = BEST_SELLERS
) -> DataFrame:
    """Return all sold lines for the `k` best-selling menu items."""
    top_seller_lines = reports.keep_top_groups(Inputs(spark, source).fact, k=k)
    return top_seller_lines.select("line_id", "order_date", "name", "quantity")


def add_overall_means(spark: SparkSession, source: Source) -> DataFrame:
    """Return each menu item's mean price and total units, with the means across all items."""
    mart = stage(marts.price_quantity(Inputs(spark, source).fact))
    return reports.attach_means(mart, ["average_price", "total_quantity_ordered"])


# Ingestion


def split_by_existence(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each stored line has a matching order header."""
    inputs = Inputs(spark, source)
    matched_lines, orphan_lines = keys.split_by_existence(
        inputs.lines, inputs.headers, "order_id"
    )
    return matched_lines.withColumn("has_header", lit(True)).unionByName(
        orphan_lines.withColumn("has_header", lit(False))
    )


def validate_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return each incoming line, with a rejection reason if its product is unknown."""
    inputs = Inputs(spark, source)
    validation_results = reports.union_all(
        checks.validate_products(inputs.incoming_lines, inputs.products)
    )
    return validation_results.select("arrival_id", "product_id", "reason")


def gate_working_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sold line, with a rejection reason if it would fail the working-hours check."""
    validation_results = reports.union_all(
        checks.validate_working_hours(Inputs(spark, source).sold_lines)
    )
    return validation_results.select("line_id", "order_time", "reason")


def next_id(spark: SparkSession, source: Source) -> DataFrame:
    """Return the next available line id."""
    return numbering.next_id(Inputs(spark, source).lines, "line_id")


def assign_line_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the line id each incoming line would get if the warehouse generated the ids."""
    inputs = Inputs(spark, source)
    arrival_ids = inputs.incoming_lines.select("arrival_id")
    return numbering.assign_ids(arrival_ids, inputs.lines, "line_id", ["arrival_id"])


def sample_products(
    spark: SparkSession, source: Source, seed: int = draws.SEED
) -> DataFrame:
    """Return a reproducible uniform sample of products, sized to match the order count."""
    inputs = Inputs(spark, source)
    return orders.sample_products(inputs.products, inputs.headers.count(), seed)
