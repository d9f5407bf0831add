"""Price and demand analysis: Pearson correlation, Spearman correlation and price elasticity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    log,
    rank,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from tillhouse.functions.dates import YEAR_MONTH, year_month
from tillhouse.functions.statistics import complete_pair, pearson, varies


def price_quantity_correlation(price_quantity: DataFrame) -> DataFrame:
    """Return one row with the correlation between mean price and units in the price mart.

    `correlation_coefficient` is the mart's primary metric: the products of the deviations, summed
    over complete pairs, divided by the total row count and by both sample standard deviations.
    Without nulls it is `pearson_coefficient` times (n - 1) / n. Each is null when undefined.
    """
    price = col("average_price")
    units = col("total_quantity_ordered").cast("double")
    paired_price, paired_units = complete_pair(price, units)
    # Re-centre the covariance from the complete-pair means to the overall means to save a pass.
    mean_correction = (avg(paired_price) - avg(price)) * (
        avg(paired_units) - avg(units)
    )
    cross_product_sum = count(paired_price) * (
        covar_pop(price, units) + mean_correction
    )
    corr = try_divide(
        cross_product_sum, count("*") * stddev_samp(price) * stddev_samp(units)
    )
    return price_quantity.agg(
        count("*").alias("group_count"),
        when(varies(price) & varies(units), corr).alias("correlation_coefficient"),
        pearson(price, units).alias("pearson_coefficient"),
    )


def price_rank_correlation(fact: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of product price and units for each size and month.

    Ranks make the result robust to outliers such as a single best seller. Lines are aggregated to
    one row per product before ranking, so no window partition is larger than the catalogue.
    """
    group_cols = ["size", *YEAR_MONTH]

    def centred_rank(col_name: str) -> Column:
        """Return the count of lower values minus higher values. Whole numbers keep sums exact."""
        window = Window.partitionBy(*group_cols)
        higher_count = count("*").over(window) - count("*").over(
            window.orderBy(col_name)
        )
        return (rank().over(window.orderBy(col_name)) - 1 - higher_count).cast("double")

    x, y = col("price_rank"), col("units_rank")
    denominator = sqrt(F.sum(x * x) * F.sum(y * y))
    return (
        fact.dropna(subset=["order_date", "quantity", "size", "price"])
        .groupBy("size", *year_month(), "product_id", "price")
        .agg(F.sum("quantity").alias("units"))
        .withColumns(
            {"price_rank": centred_rank("price"), "units_rank": centred_rank("units")}
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("product_count"),
            try_divide(F.sum(x * y), denominator).alias("rank_correlation"),
        )
    )


def price_demand_regression(fact: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log units on log price per category, one point per product.

    The slope is the price elasticity. Only products with positive price and units are included.
    """
    x = log(col("price").cast("double"))
    y = log("units")
    fitted_slope = when(varies(y), try_divide(covar_pop(x, y), var_pop(x))).otherwise(
        0.0
    )
    slope = when(varies(x), fitted_slope)
    return (
        fact.filter(col("price") > 0)
        .groupBy("category", "product_id", "price")
        .agg(F.sum("quantity").alias("units"))
        .filter(col("units") > 0)
        .groupBy("category")
        .agg(
            count("*").alias("product_count"),
            slope.alias("elasticity"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            (pearson(x, y) ** 2).alias("r_squared"),
        )
    )
