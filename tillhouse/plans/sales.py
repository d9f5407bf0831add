"""Queries on revenue, orders, traffic, the menu and baskets."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, menu, orders, revenue, traffic
from tillhouse.plans.inputs import MONTH, YEAR, Inputs, Source
from tillhouse.sources.warehouse import Warehouse


def monthly_revenue(
    spark: SparkSession, source: Source, month: int = MONTH, year: int = YEAR
) -> DataFrame:
    """Return the working-hours revenue for one calendar month."""
    return revenue.monthly_revenue(
        Inputs(spark, source).priced_lines_of(month, year), month, year
    )


def revenue_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue with its exclusions and the year-to-date total."""
    return revenue.revenue_by_month(Inputs(spark, source).priced_lines)


def daily_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue for every calendar day, with a weekly average and month-to-date total."""
    return revenue.daily_revenue_trend(Inputs(spark, source).priced_lines)


def category_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each category's monthly revenue month over month and year over year."""
    return revenue.category_growth(Inputs(spark, source).fact)


def product_revenue_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank and classify all products by revenue."""
    inputs = Inputs(spark, source)
    return revenue.product_revenue_classes(inputs.priced_lines, inputs.products)


def order_totals(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite and return the order mart, which contains each order's size and value."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse)
    warehouse.replace({orders.ORDER_TOTALS: orders.order_totals(*inputs.tables)})
    return warehouse.read(orders.ORDER_TOTALS)


def sales_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by category, size and season, including all subtotals."""
    inputs = Inputs(spark, source)
    return orders.sales_cube(*inputs.tables)


def basket_size_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distribution of units per order for lunch, dinner and other hours."""
    inputs = Inputs(spark, source)
    return traffic.basket_size_distribution(inputs.headers, inputs.lines)


def daily_peak_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return the busiest rolling one-hour window of each day."""
    inputs = Inputs(spark, source)
    return traffic.daily_peak_load(inputs.headers, inputs.lines)


def off_hours_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize orders and requests received outside working hours, by hour."""
    inputs = Inputs(spark, source)
    return traffic.off_hours_demand(
        inputs.headers, inputs.lines, inputs.requests, inputs.products
    )


def unusual_sales_days(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each day's orders with the baseline for its weekday to detect anomalies."""
    inputs = Inputs(spark, source)
    return traffic.unusual_sales_days(inputs.headers, inputs.lines)


def top_products_by_category_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five best-selling products per category and month."""
    return menu.top_products_by_category_month(Inputs(spark, source).fact)


def product_sales_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Identify products that have never sold, have stopped selling or sell intermittently."""
    inputs = Inputs(spark, source)
    return menu.product_sales_gaps(inputs.headers, inputs.lines, inputs.products)


def recipe_families(spark: SparkSession, source: Source) -> DataFrame:
    """Return groups of near-duplicate recipes with their sales."""
    inputs = Inputs(spark, source)
    return menu.recipe_families(inputs.priced_lines, inputs.product_types)


def recipe_pair_affinity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the lift (co-occurrence relative to chance) of recipe pairs ordered together."""
    return baskets.recipe_pair_affinity(_baskets(Inputs(spark, source)))


def frequent_recipe_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Return all frequent itemsets of recipes ordered together."""
    return baskets.frequent_recipe_sets(_baskets(Inputs(spark, source)))


def recipe_centrality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each recipe's centrality in the order co-occurrence graph."""
    return baskets.recipe_centrality(_baskets(Inputs(spark, source)))


def _baskets(inputs: Inputs) -> DataFrame:
    return baskets.recipe_baskets(inputs.headers, inputs.lines, inputs.products)
