"""Test that corrections rewrite monthly partitions without sorting their rows."""

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, isnotnull

from tests.comparison import assert_same_rows
from tests.plans import plan_of
from tillhouse.etl.corrections import restate_fact_prices
from tillhouse.schemas import PRODUCTS, SALES_FACT


def test_restated_partitions_are_written_without_sort(
    small_warehouse, settings, monkeypatch
):
    # By default, Spark sorts the rows so that it only needs one output file open at a time.
    settings({"spark.sql.maxConcurrentOutputFileWriters": "0"})
    original_sql, write_plans = SparkSession.sql, []

    def capture_write_plan(spark, statement, **kwargs):
        result_df = original_sql(spark, statement, **kwargs)
        if statement.startswith("INSERT"):
            write_plans.append(plan_of(result_df))
        return result_df

    monkeypatch.setattr(SparkSession, "sql", capture_write_plan)
    original_df = small_warehouse.read(SALES_FACT)
    start_date = dt.date(2000, 1, 1)
    increased_prices_df = small_warehouse.read(PRODUCTS).withColumn(
        "price", col("price") + 1
    )
    restate_fact_prices(small_warehouse, increased_prices_df, start_date)
    assert write_plans and all(
        "Scan parquet" in plan and "Sort" not in plan for plan in write_plans
    )
    expected_df = original_df.withColumn(
        "price", col("price") + isnotnull("order_date").cast("int")
    )
    assert_same_rows(small_warehouse.read(SALES_FACT), expected_df.collect())
