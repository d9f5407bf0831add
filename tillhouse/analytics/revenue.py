"""Revenue reports. Revenue is price times quantity, on lines sold in working hours only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    expr,
    lit,
    trunc,
    when,
    zeroifnull,
)

from tillhouse.functions.amounts import (
    keyword_units,
    line_amount,
    line_revenue,
    percent,
    ratio,
    sum_or_zero,
)
from tillhouse.functions.dates import YEAR_MONTH, year_month
from tillhouse.operators.numbering import with_prefix_sums
from tillhouse.operators.reports import (
    fill_calendar,
    filter_flag,
    filter_month,
    money_as_double,
    subtotals_by_price,
)
from tillhouse.sources.scratch import stage

DAYS_PER_WEEK = 7

# Exclusive class A and B thresholds on the cumulative revenue percentage of higher-ranked products.
CLASS_A_BELOW, CLASS_B_BELOW = 80, 95


def monthly_revenue(fact: DataFrame, month: int, year: int) -> DataFrame:
    """Return one row with the month's revenue, or null if no eligible line has an amount."""
    eligible_lines = filter_flag(filter_month(fact, month, year), "working_hours")
    return money_as_double(
        eligible_lines.agg(F.sum(line_amount()).alias("total_revenue"))
    )


def control_totals(fact: DataFrame) -> DataFrame:
    """Return monthly counts and sums for reconciling one fact table build against another."""
    return money_as_double(
        fact.groupBy(*year_month()).agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("units"),
            F.sum(keyword_units()).alias("keyword_units"),
            F.sum(line_revenue()).alias("total_revenue"),
        )
    )


def revenue_by_month(fact: DataFrame) -> DataFrame:
    """Return monthly and year-to-date revenue, plus excluded off-hours sales and unvalued lines."""
    off_hours_amount = when(col("working_hours") == 0, line_amount())
    valued_line_count = when(col("price").isNotNull(), col("quantified_lines"))
    ytd_window = Window.partitionBy("order_year").orderBy("order_month")
    return money_as_double(
        subtotals_by_price(_drop_null_dates(fact), *year_month())
        .groupBy(*YEAR_MONTH)
        .agg(
            F.sum(line_revenue()).alias("total_revenue"),
            F.sum(off_hours_amount).alias("off_hours_revenue"),
            F.sum("line_count").alias("line_count"),
            (F.sum("line_count") - sum_or_zero(valued_line_count)).alias(
                "unvalued_lines"
            ),
        )
        .withColumn("year_to_date", F.sum("total_revenue").over(ytd_window))
    )


def daily_revenue_trend(fact: DataFrame) -> DataFrame:
    """Return each calendar day's revenue, 7-day average, weekly change and month-to-date total.

    Each day's revenue is exploded across the following week to avoid an unpartitioned window.
    """
    daily = fact.groupBy("order_date").agg(F.sum(line_revenue()).alias("revenue"))
    exploded = fill_calendar(daily).withColumn(
        "age", explode(lit(list(range(DAYS_PER_WEEK + 1))))
    )

    def lag_revenue(min_days: int, max_days: int) -> Column:
        return when(col("age").between(min_days, max_days), col("revenue"))

    today = lag_revenue(0, 0)
    trailing_week = lag_revenue(0, DAYS_PER_WEEK - 1)
    week_ago = lag_revenue(DAYS_PER_WEEK, DAYS_PER_WEEK)
    mtd_window = Window.partitionBy(trunc("order_date", "month")).orderBy("order_date")
    return money_as_double(
        exploded.groupBy(date_add("order_date", "age").alias("order_date"))
        .agg(
            F.max(today).alias("revenue"),
            ratio(F.sum(trailing_week), count(trailing_week)).alias("average_7d"),
            (F.max(today) - F.max(week_ago)).alias("week_change"),
        )
        .filter(col("revenue").isNotNull())
        .withColumn("month_to_date", F.sum("revenue").over(mtd_window))
        .select("order_date", "revenue", "average_7d", "month_to_date", "week_change")
    )


def category_growth(fact: DataFrame) -> DataFrame:
    """Return monthly category revenue, its share, and month-on-month and year-on-year growth."""
    category_window = Window.partitionBy("category").orderBy(
        expr("12 * order_year + order_month")
    )

    def growth_pct(lag_months: int) -> Column:
        baseline = F.max("revenue").over(
            category_window.rangeBetween(-lag_months, -lag_months)
        )
        return percent(col("revenue") - baseline, baseline)

    month_total = F.sum("revenue").over(Window.partitionBy(*YEAR_MONTH))
    return money_as_double(
        subtotals_by_price(_drop_null_dates(fact), "category", *year_month())
        .groupBy("category", *YEAR_MONTH)
        .agg(sum_or_zero(line_revenue()).alias("revenue"))
        .withColumns(
            {
                "pct_of_month": percent("revenue", month_total),
                "month_growth_pct": growth_pct(1),
                "year_growth_pct": growth_pct(12),
            }
        )
    )


def product_revenue_classes(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all products by revenue and assign ABC classes, or `none` if revenue is not positive."""
    subtotals = subtotals_by_price(fact, "product_id")
    product_totals = subtotals.groupBy("product_id").agg(
        F.sum(line_revenue()).alias("revenue")
    )
    revenues = stage(
        products.join(product_totals, "product_id", "left").select(
            "product_id", zeroifnull("revenue").alias("revenue")
        )
    )
    has_revenue = col("revenue") > 0
    preceding_revenue = col("revenue_before")
    ranked = with_prefix_sums(
        revenues,
        [desc("revenue"), "product_id"],
        {"products_before": lit(1), "revenue_before": col("revenue")},
    ).withColumn("total", revenues.filter(has_revenue).agg(F.sum("revenue")).scalar())
    revenue_class = (
        when(~has_revenue, "none")
        .when(100 * preceding_revenue < CLASS_A_BELOW * col("total"), "A")
        .when(100 * preceding_revenue < CLASS_B_BELOW * col("total"), "B")
        .otherwise("C")
    )
    return money_as_double(
        ranked.select(
            "product_id",
            "revenue",
            (col("products_before") + 1).alias("revenue_rank"),
            when(has_revenue, percent(preceding_revenue, "total")).alias("pct_before"),
            revenue_class.alias("revenue_class"),
        )
    )


def _drop_null_dates(fact: DataFrame) -> DataFrame:
    return fact.filter(col("order_date").isNotNull())
