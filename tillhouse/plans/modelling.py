"""Queries for approximate aggregation, sampling, forecasting and machine learning.

Model and baseline scores are logged and stored in the table `<query>_score`.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import estimates
from tillhouse.models import forecasts, propensity, segments, suggestions
from tillhouse.models.backtest import publish_backtest
from tillhouse.plans.inputs import Inputs, Source
from tillhouse.sources.warehouse import Warehouse

# Default holdout period for each model.
FORECAST_FROM = dt.date(2015, 12, 1)
FORECAST_DAYS = 31
PREDICT_FROM = dt.date(2015, 1, 1)
SUGGEST_FROM = dt.date(2015, 10, 1)


def approx_order_reach(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store a sketch per product and estimate distinct orders by product, recipe and category."""
    inputs = Inputs(spark, source)
    warehouse = inputs.stock(warehouse)
    warehouse.replace(
        {estimates.PRODUCT_REACH: estimates.product_reach_sketches(inputs.sold_lines)}
    )
    sketches = warehouse.read(estimates.PRODUCT_REACH)
    return estimates.order_reach(sketches, inputs.products, inputs.product_types)


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate order value quantiles for each month."""
    inputs = Inputs(spark, source)
    return estimates.order_value_quantiles(
        inputs.headers, inputs.lines, inputs.products
    )


def approx_frequent_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the most frequent whole-order product combinations."""
    inputs = Inputs(spark, source)
    return estimates.frequent_combinations(inputs.headers, inputs.lines)


def sample_orders_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return a reproducible, weighted 1% sample of orders, stratified by month."""
    inputs = Inputs(spark, source)
    return estimates.sample_orders_by_month(inputs.headers, inputs.lines)


def forecast_category_demand(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    first_day: dt.date = FORECAST_FROM,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Return forecast and actual daily units per menu category, for purchasing."""
    inputs = Inputs(spark, source)
    backtest = forecasts.forecast_category_demand(inputs.fact, first_day, days)
    return publish_backtest(
        inputs.stock(warehouse), "forecast_category_demand", backtest
    )


def forecast_ingredient_demand(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    first_day: dt.date = FORECAST_FROM,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Return forecast and actual daily units that contain each ingredient, for purchasing."""
    inputs = Inputs(spark, source)
    sales_tables = (inputs.priced_lines, inputs.product_types)
    backtest = forecasts.forecast_ingredient_demand(*sales_tables, first_day, days)
    return publish_backtest(
        inputs.stock(warehouse), "forecast_ingredient_demand", backtest
    )


def forecast_hourly_orders(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    first_day: dt.date = FORECAST_FROM,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Return forecast and actual orders per hour, for staffing."""
    inputs = Inputs(spark, source)
    backtest = forecasts.forecast_hourly_orders(inputs.headers, first_day, days)
    return publish_backtest(inputs.stock(warehouse), "forecast_hourly_orders", backtest)


def predict_keyword_orders(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    first_day: dt.date = PREDICT_FROM,
) -> DataFrame:
    """Predict the probability that each holdout order includes olives, from its timing and size."""
    inputs = Inputs(spark, source)
    labeled_orders = propensity.label_keyword_orders(*inputs.tables)
    backtest = propensity.predict_keyword_orders(labeled_orders, first_day)
    return publish_backtest(inputs.stock(warehouse), "predict_keyword_orders", backtest)


def segment_orders(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each order's taste segment; write segment sizes and profiles to `taste_segments`."""
    inputs = Inputs(spark, source)
    profiles = segments.build_order_profiles(*inputs.tables)
    segmentation = segments.segment_orders(profiles)
    inputs.stock(warehouse).replace({segments.TASTE_SEGMENTS: segmentation.segments})
    return segmentation.orders


def recommend_basket_additions(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    first_day: dt.date = SUGGEST_FROM,
) -> DataFrame:
    """Return five recommended recipes per holdout order, and the recipe actually added last."""
    inputs = Inputs(spark, source)
    baskets = suggestions.build_ordered_baskets(
        inputs.headers, inputs.lines, inputs.products
    )
    backtest = suggestions.recommend_basket_additions(baskets, first_day)
    return publish_backtest(
        inputs.stock(warehouse), "recommend_basket_additions", backtest
    )
