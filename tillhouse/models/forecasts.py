"""Daily forecasts for multiple time series.

A forecast is the product of three factors, each robust to outliers such as a closure, a festival
or a single catering order:

* level: the median of the series' recent weekly means;
* weekday factor: estimated from a year of the series' daily values, with outliers clipped;
* seasonal factor: the change in all series combined over the same weeks a year earlier.

The baseline is the series' mean on the same weekday in the last four weeks. Sales are first
aggregated to one row per series and day; after that no group exceeds about a year of daily rows.
"""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    least,
    lit,
    median,
    percentile,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.etl.fact import filter_valid_time_headers
from tillhouse.functions.clock import hour_of_day
from tillhouse.functions.dates import day_of_week
from tillhouse.models.backtest import Backtest, score
from tillhouse.operators.joins import join_ingredients
from tillhouse.sources.scratch import stage

WEEKS_PER_YEAR = 52
LEVEL_WEEKS = 8
BASELINE_WEEKS = 4
CLIP_QUANTILES = [0.1, 0.9]

# Added to both daily totals of the seasonal ratio to shrink it towards 1 when sales are low.
SEASON_PRIOR = 30


def forecast_category_demand(
    fact: DataFrame, start_date: dt.date, days: int
) -> Backtest:
    """Forecast daily units for each category with sales before `start_date`."""
    return _forecast_units(fact, "category", start_date, days)


def forecast_ingredient_demand(
    fact: DataFrame, product_types: DataFrame, start_date: dt.date, days: int
) -> Backtest:
    """Forecast daily units containing each ingredient with sales before `start_date`.

    Sales are aggregated per recipe before joining ingredients, to avoid fanning out order lines.
    """
    units = F.sum("quantity").alias("quantity")
    recipe_sales = fact.groupBy("product_type_id", "order_date").agg(units)
    ingredient_sales = join_ingredients(recipe_sales, product_types)
    return _forecast_units(ingredient_sales, "ingredient", start_date, days)


def forecast_hourly_orders(
    headers: DataFrame, start_date: dt.date, days: int
) -> Backtest:
    """Forecast order counts for all 24 hours of each day."""
    daily = stage(
        filter_valid_time_headers(headers)
        .groupBy(hour_of_day("order_time").alias("series"), "order_date")
        .agg(count("*").alias("actual"))
    )
    hours = headers.sparkSession.range(24).select(col("id").cast("int").alias("series"))
    predictions, metrics = forecast_series(daily, hours, start_date, days)
    renamed_df = predictions.toDF(
        "order_hour", "order_date", "actual_orders", "forecast_orders"
    )
    return Backtest(
        renamed_df.select("order_date", *renamed_df.drop("order_date").columns), metrics
    )


def forecast_series(
    daily: DataFrame, series: DataFrame, start_date: dt.date, days: int
) -> Backtest:
    """Forecast each `series` for `days` days, training only on data before `start_date`.

    `daily` has the columns `series`, `order_date` and `actual`. Missing days count as 0.
    """
    history_start = start_date - dt.timedelta(weeks=WEEKS_PER_YEAR + LEVEL_WEEKS)
    train_df = daily.filter(col("order_date") < start_date)
    history = stage(
        _fill_missing_days(train_df, series, history_start, start_date)
        .filter(col("order_date") >= train_df.agg(F.min("order_date")).scalar())
        .withColumn("weeks_ago", ceil(datediff(lit(start_date), "order_date") / 7))
    )
    weekly = history.groupBy("series", "weeks_ago").agg(avg("actual").alias("mean"))
    levels = weekly.groupBy("series").agg(
        _median_weekly_mean(1, LEVEL_WEEKS).alias("level")
    )
    forecast = (
        col("level") * coalesce("pattern", lit(1.0)) * _seasonal_factor(weekly, days)
    )
    test_df = stage(
        _fill_missing_days(daily, series, start_date, start_date + dt.timedelta(days))
        .join(levels, "series", "left")
        .join(_weekday_factors(history), ["series", "day_of_week"], "left")
        .select(
            "series",
            "order_date",
            "actual",
            _clip_at_zero(forecast).alias("forecast"),
            _clip_at_zero(col("baseline")).alias("baseline"),
        )
    )
    errors = (F.abs(col(name) - col("actual")) for name in ("forecast", "baseline"))
    return Backtest(
        test_df.drop("baseline"), score(test_df, "mean absolute error", *errors)
    )


def _forecast_units(
    sales: DataFrame, series_col: str, start_date: dt.date, days: int
) -> Backtest:
    daily = stage(
        sales.dropna(subset=[series_col, "order_date"])
        .groupBy(col(series_col).alias("series"), "order_date")
        .agg(F.sum("quantity").alias("actual"))
    )
    series = daily.filter(col("order_date") < start_date).select("series").distinct()
    predictions, metrics = forecast_series(daily, series, start_date, days)
    renamed_df = predictions.toDF(
        series_col, "order_date", "actual_units", "forecast_units"
    )
    return Backtest(renamed_df, metrics)


def _fill_missing_days(
    daily: DataFrame, series: DataFrame, start: dt.date, stop: dt.date
) -> DataFrame:
    dates = explode(sequence(lit(start), lit(stop - dt.timedelta(1))))
    return (
        series.withColumn("order_date", dates)
        .join(daily, ["series", "order_date"], "left")
        .select(
            "series", "order_date", day_of_week(), zeroifnull("actual").alias("actual")
        )
    )


def _weekday_factors(history: DataFrame) -> DataFrame:
    weekday_window = Window.partitionBy("series", "day_of_week")
    bounds = percentile("actual", CLIP_QUANTILES).over(weekday_window)
    clipped = least(greatest("actual", col("bounds")[0]), col("bounds")[1])
    recent_actual = when(col("weeks_ago") <= BASELINE_WEEKS, col("actual"))
    series_mean = avg("usual").over(Window.partitionBy("series"))
    return (
        history.filter(col("weeks_ago") <= WEEKS_PER_YEAR)
        .withColumn("bounds", bounds)
        .groupBy("series", "day_of_week")
        .agg(
            _clip_at_zero(avg(clipped)).alias("usual"),
            (F.sum(recent_actual) / BASELINE_WEEKS).alias("baseline"),
        )
        .withColumn("pattern", try_divide("usual", series_mean))
    )


def _seasonal_factor(weekly: DataFrame, days: int) -> Column:
    """Return last year's ratio of the forecast weeks to the preceding weeks; 1 without history."""
    horizon_level = _median_weekly_mean(
        WEEKS_PER_YEAR + 1 - math.ceil(days / 7), WEEKS_PER_YEAR
    )
    base_level = _median_weekly_mean(WEEKS_PER_YEAR + 1, WEEKS_PER_YEAR + LEVEL_WEEKS)
    factor = when(
        base_level > 0, (horizon_level + SEASON_PRIOR) / (base_level + SEASON_PRIOR)
    )
    pooled = weekly.groupBy("weeks_ago").agg(F.sum("mean").alias("mean"))
    return pooled.agg(coalesce(factor, lit(1.0))).scalar()


def _median_weekly_mean(min_weeks_ago: int, max_weeks_ago: int) -> Column:
    return median(
        when(col("weeks_ago").between(min_weeks_ago, max_weeks_ago), col("mean"))
    )


def _clip_at_zero(value: Column) -> Column:
    """Replace negative and null values with 0."""
    return greatest(value, lit(0.0))
