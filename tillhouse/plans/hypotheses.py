"""Queries for the four business hypotheses: keyword, peak times, seasonality and pricing."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import marts, menu, pricing, traffic
from tillhouse.plans.inputs import Inputs, Source
from tillhouse.schemas import SALES_FACT
from tillhouse.sources.warehouse import Warehouse, publish_session_view


def hypothesis_report(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the four mart views over the fact table and return the results per hypothesis."""
    warehouse = Inputs(spark, source).stock(warehouse, SALES_FACT)
    marts.publish_marts(warehouse)
    return marts.hypothesis_report(warehouse)


def count_keyword_types(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct recipes sold that contain olives."""
    return marts.count_keyword_types(Inputs(spark, source).fact)


def keyword_share_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly unit percentages with and without olives, and publish a session view."""
    mart = marts.keyword_share_by_month(Inputs(spark, source).fact)
    return publish_session_view(mart, "keyword_share_by_month")


def keyword_preference_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether recipes with olives undersell relative to their menu share, by month."""
    return menu.keyword_preference_by_month(Inputs(spark, source).fact)


def ingredient_share_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly count and share of units sold that contain each ingredient."""
    inputs = Inputs(spark, source)
    return menu.ingredient_share_by_month(inputs.priced_lines, inputs.product_types)


def busiest_times(spark: SparkSession, source: Source) -> DataFrame:
    """Count sold lines and orders by weekday, hour and meal period, and publish a session view."""
    inputs = Inputs(spark, source)
    return publish_session_view(
        marts.busiest_times(inputs.headers, inputs.lines), "busiest_times"
    )


def day_part_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each weekday's lunch, dinner and other hours by orders per trading hour."""
    inputs = Inputs(spark, source)
    return traffic.day_part_comparison(inputs.headers, inputs.lines)


def seasonal_top_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return units per season for the five best-selling menu items, and publish a session view."""
    mart = marts.seasonal_top_products(Inputs(spark, source).fact)
    return publish_session_view(mart, "seasonal_top_products")


def best_seller_peak_seasons(spark: SparkSession, source: Source) -> DataFrame:
    """Return the peak season for each of the five best sellers."""
    return marts.best_seller_peak_seasons(Inputs(spark, source).fact)


def season_preference_test(spark: SparkSession, source: Source) -> DataFrame:
    """Test whether each menu item's seasonality differs from that of overall sales."""
    return menu.season_preference_test(Inputs(spark, source).fact)


def price_quantity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean price and total units per menu item, and publish a session view."""
    mart = marts.price_quantity(Inputs(spark, source).fact)
    return publish_session_view(mart, "price_quantity")


def price_quantity_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation between price and units sold across menu items."""
    return pricing.price_quantity_correlation(
        marts.price_quantity(Inputs(spark, source).fact)
    )


def price_rank_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the rank correlation between price and units sold for each size and month."""
    return pricing.price_rank_correlation(Inputs(spark, source).priced_lines)


def price_demand_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the price sensitivity of demand for each menu category."""
    return pricing.price_demand_regression(Inputs(spark, source).fact)
