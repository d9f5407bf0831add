"""Evaluate a model's held-out predictions against a simple baseline."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, lit

from tillhouse.schemas import Table
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class Backtest(NamedTuple):
    """Predictions for the held-out period and a single row of evaluation scores."""

    predictions: DataFrame
    score: DataFrame


def score(
    test_df: DataFrame, metric_name: str, model_metric: Column, baseline_metric: Column
) -> DataFrame:
    """Return one row with the mean of a per-case metric for the model and the baseline."""
    return test_df.agg(
        lit(metric_name).alias("metric"),
        count("*").alias("cases"),
        avg(model_metric).alias("model"),
        avg(baseline_metric).alias("baseline"),
    )


def score_table(model_name: str) -> Table:
    """Return the table definition for a model's latest score."""
    schema = "metric STRING, cases BIGINT, model DOUBLE, baseline DOUBLE"
    return Table(f"{model_name}_score", schema)


def publish_backtest(
    warehouse: Warehouse, model_name: str, backtest: Backtest
) -> DataFrame:
    """Store and log a backtest's score, and return its predictions."""
    table = score_table(model_name)
    warehouse.replace({table: backtest.score})
    logger.info(
        "%s: %s over %s held-out cases is %s; the baseline's is %s",
        model_name,
        *warehouse.read(table).first(),
    )
    return backtest.predictions
