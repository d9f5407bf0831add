"""Order timing and size reports for staffing and kitchen capacity planning.

Every window runs over rows pre-aggregated by day, hour or second, so its size is bounded by the
number of time buckets rather than the number of orders.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    median,
    rank,
    struct,
    when,
    zeroifnull,
)

from tillhouse.etl.fact import normalize_order_times, filter_valid_time_headers
from tillhouse.functions.amounts import line_amount, percent, sum_or_zero
from tillhouse.functions.clock import (
    day_part,
    day_part_of_hour,
    hour_of_day,
    in_working_hours,
    second_of_day,
    time_from_seconds,
)
from tillhouse.functions.dates import day_of_week
from tillhouse.intake.checks import OUTSIDE_HOURS
from tillhouse.intake.orders import validate_requests
from tillhouse.operators.joins import join_products, prefilter_lines, summarise_orders
from tillhouse.operators.reports import fill_calendar, union_all
from tillhouse.sources.scratch import stage


def day_part_comparison(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Rank lunch, dinner and the other hours of each weekday by orders per active hour."""
    rank_window = Window.partitionBy("day_of_week").orderBy(desc("orders_per_hour"))
    return (
        summarise_orders(filter_valid_time_headers(headers), lines)
        .groupBy("order_date", hour_of_day("order_time").alias("order_hour"))
        .agg(count("*").alias("orders"), F.sum("line_count").alias("lines"))
        .groupBy(day_of_week(), day_part_of_hour("order_hour").alias("time_period"))
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("lines").alias("line_count"),
            count("*").alias("active_hours"),
        )
        .withColumn("orders_per_hour", col("order_count") / col("active_hours"))
        .withColumn("busy_rank", rank().over(rank_window))
    )


def basket_size_distribution(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Count orders by meal period and basket size in units, with cumulative percentages."""
    units = F.sum("quantity").alias("units")
    period_window = Window.partitionBy("time_period")
    period_total = F.sum("order_count").over(period_window)
    cumulative_count = F.sum("order_count").over(period_window.orderBy("units"))
    return (
        summarise_orders(normalize_order_times(headers), lines, units, keep_empty=True)
        .groupBy(
            day_part("order_time").alias("time_period"),
            zeroifnull("units").alias("units"),
        )
        .agg(count("*").alias("order_count"))
        .withColumn("pct_orders", percent("order_count", period_total))
        .withColumn("cumulative_pct", percent(cumulative_count, period_total))
    )


def daily_peak_load(
    headers: DataFrame, lines: DataFrame, window_seconds: int = 3600
) -> DataFrame:
    """Find each day's earliest rolling window (one hour by default) with the most units.

    Rolling sums are computed as the difference of two running totals. Spark would recompute a
    sliding frame for every row, which on a busy day is thousands of times more expensive.
    """
    day_window = Window.partitionBy("order_date").orderBy("second")
    lagged_window = day_window.rangeBetween(Window.unboundedPreceding, -window_seconds)

    def rolling_sum(measure: str) -> Column:
        return F.sum(measure).over(day_window) - zeroifnull(
            F.sum(measure).over(lagged_window)
        )

    positive_units = sum_or_zero(when(col("quantity") > 0, col("quantity"))).alias(
        "load"
    )
    peak_sort_key = struct(-col("span_units"), "second", "span_units", "span_orders")
    return (
        summarise_orders(filter_valid_time_headers(headers), lines, positive_units)
        .groupBy("order_date", second_of_day("order_time").alias("second"))
        .agg(F.sum("load").alias("units"), count("*").alias("orders"))
        .withColumns(
            {"span_units": rolling_sum("units"), "span_orders": rolling_sum("orders")}
        )
        .groupBy("order_date")
        .agg(F.min(peak_sort_key).alias("peak"), F.sum("units").alias("day_units"))
        .select(
            "order_date",
            time_from_seconds("peak.second").alias("peak_end"),
            col("peak.span_units").alias("peak_units"),
            col("peak.span_orders").alias("peak_orders"),
            "day_units",
        )
    )


def off_hours_demand(
    headers: DataFrame, lines: DataFrame, requests: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarise demand outside working hours, by hour, to assess longer opening hours.

    `origin` is `stored_order` for orders excluded from revenue, and `declined_request` for requests
    rejected only for being outside working hours. `active_days` counts distinct dates with demand.
    """
    off_hours_headers = stage(
        filter_valid_time_headers(headers).filter(~in_working_hours("order_time"))
    )
    priced_lines = join_products(prefilter_lines(off_hours_headers, lines), products)
    order_value = F.sum(line_amount()).alias("value")
    validated = validate_requests(requests, products)
    declined = validated.filter(col("status") == OUTSIDE_HOURS).distinct()
    orders_by_origin = {
        "stored_order": summarise_orders(off_hours_headers, priced_lines, order_value),
        "declined_request": join_products(declined, products).withColumn(
            "value", line_amount()
        ),
    }
    return (
        union_all(
            df.withColumn("origin", lit(origin))
            for origin, df in orders_by_origin.items()
        )
        .groupBy("origin", hour_of_day("order_time").alias("order_hour"))
        .agg(
            count("*").alias("order_count"),
            count_distinct("order_date").alias("active_days"),
            sum_or_zero("value").cast("double").alias("order_value"),
        )
    )


def unusual_sales_days(
    headers: DataFrame, lines: DataFrame, mad_factor: float = 5
) -> DataFrame:
    """Classify each day's order count as `high`, `low` or `normal` against its weekday's median.

    The threshold is a multiple of the median absolute deviation (MAD), which is robust to outliers.
    """
    orders = summarise_orders(headers, lines)
    daily = orders.groupBy("order_date").agg(count("*").alias("order_count"))
    weekday_window = Window.partitionBy("day_of_week")
    deviation = col("order_count") - col("usual_orders")
    threshold = mad_factor * col("usual_deviation")
    label = (
        when(deviation > threshold, "high")
        .when(-deviation > threshold, "low")
        .otherwise("normal")
    )
    return (
        fill_calendar(daily)
        .select("*", day_of_week())
        .withColumn("usual_orders", median("order_count").over(weekday_window))
        .withColumn("usual_deviation", median(F.abs(deviation)).over(weekday_window))
        .withColumn("verdict", label)
        .drop("day_of_week")
    )
