"""Predict whether an order contains the keyword ingredient, using only its timing and size."""

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    dayofweek,
    exp,
    least,
    lit,
    log,
    month,
    sin,
    struct,
)

from tillhouse.etl.fact import enrich_lines, filter_valid_time_headers
from tillhouse.functions.clock import DINNER, LUNCH, day_part_of_hour, hour_of_day
from tillhouse.models.backtest import Backtest, score
from tillhouse.operators.joins import summarise_orders
from tillhouse.sources.scratch import stage

EVENING_START_HOUR = 17
WEEKEND = (1, 7)
DEFAULT_PROBABILITY = 0.5

# L2 penalty on the summed loss. It regularises small training sets and matters less as they grow.
PENALTY = 20

# The baseline puts all orders with at least this many lines in one size bucket.
LARGE_ORDER_LINES = 4

_FEATURE_COLUMNS = ("month", "weekend", "hour", "line_count")


def label_keyword_orders(
    headers: DataFrame, lines: DataFrame, products: DataFrame, product_types: DataFrame
) -> DataFrame:
    """Return features and a `has_keyword` label for each order with lines, a date and a time."""
    label = F.max("has_keyword").alias("has_keyword")
    enriched_lines = enrich_lines(lines, products, product_types)
    return summarise_orders(
        filter_valid_time_headers(headers), enriched_lines, label
    ).select(
        "order_id",
        "order_date",
        month("order_date").alias("month"),
        dayofweek("order_date").isin(*WEEKEND).alias("weekend"),
        hour_of_day("order_time").alias("hour"),
        "line_count",
        "has_keyword",
    )


def predict_keyword_orders(orders: DataFrame, split_date: dt.date) -> Backtest:
    """Fit a logistic regression on the orders before `split_date` and score the rest.

    Orders with identical features and label are aggregated into one weighted row, so the cost of
    an optimiser iteration is independent of the order count. The baseline is the training set's
    keyword rate by meal period and order size.
    """
    orders = stage(orders)
    is_train = col("order_date") < split_date
    train_df = stage(
        orders.filter(is_train).groupBy(*_FEATURE_COLUMNS, "has_keyword").count()
    )
    predictions = _with_probability(train_df, orders.filter(~is_train))

    bucket = struct(
        day_part_of_hour("hour"), least("line_count", lit(LARGE_ORDER_LINES))
    )
    keyword_rate = F.sum(col("count") * col("has_keyword")) / F.sum("count")
    baseline_rates = train_df.groupBy(bucket.alias("cell")).agg(
        keyword_rate.alias("baseline")
    )
    eval_df = predictions.withColumn("cell", bucket).join(
        baseline_rates, "cell", "left"
    )
    errors = (
        (col(name) - col("has_keyword")) ** 2 for name in ("probability", "baseline")
    )
    return Backtest(
        predictions.select("order_id", "has_keyword", "probability"),
        score(
            eval_df.fillna(DEFAULT_PROBABILITY, ["baseline"]),
            "mean squared error",
            *errors
        ),
    )


def _with_probability(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    (order_count,) = train_df.agg(F.sum("count")).first()
    if not order_count:
        return test_df.withColumn("probability", lit(DEFAULT_PROBABILITY))
    estimator = LogisticRegression(
        family="binomial",
        labelCol="has_keyword",
        weightCol="count",
        regParam=PENALTY / order_count,
    )
    features = _features()
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(array(*features)))
    )
    # Score with a column expression to avoid converting every order to a vector.
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return test_df.withColumn(
        "probability", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    )


def _features() -> list[Column]:
    day_part = day_part_of_hour("hour")
    month_angle = col("month") * (2 * math.pi / 12)
    features = [
        log("line_count"),
        day_part == LUNCH,
        day_part == DINNER,
        col("hour") >= EVENING_START_HOUR,
        col("weekend"),
        sin(month_angle),
        cos(month_angle),
    ]
    return [feature.cast("double") for feature in features]
