"""Synthetic tables of arbitrary size for testing how much data a job moves."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, spark_partition_id

from tillhouse.schemas import ORDER_HEADERS, ORDER_LINES
from tillhouse.sources.scratch import stage


def generate_headers(spark: SparkSession, n_rows: int) -> DataFrame:
    """Generate order headers with sequential IDs from 0 and the same order date and time."""
    df = spark.range(n_rows).selectExpr("id", "DATE'2015-07-01'", "'12:00:00'")
    return stage(df.toDF(*ORDER_HEADERS.columns))


def generate_lines(spark: SparkSession, n_rows: int, first: int = 0) -> DataFrame:
    """Generate order lines with sequential IDs from `first`, two lines per order."""
    df = spark.range(first, first + n_rows).selectExpr("id", "id DIV 2", "'t1_s'", "1")
    return stage(df.toDF(*ORDER_LINES.columns))


def to_incoming_lines(lines_df: DataFrame) -> DataFrame:
    """Convert order lines to the incoming feed schema, with `entered_at` fixed at noon."""
    entered_at_expr = "TIMESTAMP_NTZ'2016-01-04 12:00:00' AS entered_at"
    return lines_df.selectExpr("line_id AS arrival_id", "*", entered_at_expr)


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(Counter(partition_ids.to_pylist()).values())


def max_file_rows(stored_df: DataFrame) -> int:
    """Return the row count of the largest file, i.e. one task's output for one month."""
    return max(Counter(stored_df.select(input_file_name()).collect()).values())
