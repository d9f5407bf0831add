"""Scalability tests for scan pruning, shuffle avoidance and data skew handling."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_date,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tests.plans import only_scalable_plans, plan_of, recorded_plans, rows_scanned
from tests.small_data import NOON
from tillhouse.etl.fact import sales_fact
from tillhouse.etl.loading import load_tables, sift_delivery
from tillhouse.intake.checks import resolve_timestamp
from tillhouse.intake.judging import validate_lines
from tillhouse.operators.joins import join_order_lines
from tillhouse.operators.keys import mark_key_violations, semi_join_batch
from tillhouse.operators.numbering import with_previous_non_null
from tillhouse.plans import hypotheses, modelling, sales, steps
from tillhouse.plans.inputs import Inputs
from tillhouse.schemas import ORDER_LINES, SALES_FACT
from tillhouse.sources.scratch import stage
from tillhouse.sources.warehouse import cluster_by_month

NUM_ROWS = 60_000


@pytest.fixture
def as_on_a_cluster(settings):
    """Simulate cluster-scale data by disabling auto-broadcast and lowering AQE size thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


@pytest.fixture
def unaided(settings):
    """Disable AQE skew join optimization."""
    settings({"spark.sql.adaptive.skewJoin.enabled": "false"})


@pytest.fixture
def hot_lines(spark, as_on_a_cluster):
    """Skewed lines: a third share a line id, another third an order id, and all share a product."""
    bucket = col("id") % 3
    return stage(
        spark.range(100, 100 + NUM_ROWS, numPartitions=16).select(
            col("id").alias("arrival_id"),
            when(bucket == 0, 77).otherwise(col("id")).alias("line_id"),
            when(bucket == 1, 2).otherwise(col("id")).alias("order_id"),
            lit("t1_s").alias("product_id"),
            lit(1).alias("quantity"),
            resolve_timestamp(NOON).alias("entered_at"),
        )
    )


def assert_no_partition_skew(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    assert len(partition_ids) == NUM_ROWS
    assert max(partition_ids.value_counts().field("counts").to_pylist()) < NUM_ROWS / 5


def scan_schemas(df):
    return re.findall(r"ReadSchema: struct<(.*)>", plan_of(df))


def test_key_validation_avoids_skew_on_hot_key(hot_lines, unaided):
    assert_no_partition_skew(mark_key_violations(hot_lines, "line_id", ["arrival_id"]))


def test_line_validation_avoids_skew_on_hot_order(
    spark, small_folder, hot_lines, unaided
):
    data = Inputs(spark, small_folder)
    assert_no_partition_skew(
        validate_lines(hot_lines, data.headers, data.lines, data.products)
    )


def test_header_join_avoids_skew_on_hot_order(spark, small_folder, hot_lines):
    data = Inputs(spark, small_folder)
    headers = spark.range(200 + NUM_ROWS).select("id", current_date(), lit("12:00:00"))
    catalog = (data.products, data.product_types)
    assert_no_partition_skew(
        sales_fact(headers.toDF(*data.headers.columns), hot_lines, *catalog)
    )


def test_hot_order_is_isolated_before_shuffle(spark, hot_lines, unaided):
    assert_no_partition_skew(
        join_order_lines(spark.range(200 + NUM_ROWS).toDF("order_id"), hot_lines)
    )


def test_clustering_avoids_skew_on_hot_date(hot_lines, unaided):
    single_day_df = hot_lines.withColumn("order_date", current_date())
    unique_df = single_day_df.withColumn("line_id", col("arrival_id"))
    assert_no_partition_skew(cluster_by_month(unique_df, SALES_FACT))


def test_load_with_few_duplicate_keys_avoids_shuffle(spark, sample_folder):
    outputs = sift_delivery(
        ORDER_LINES, Inputs(spark, sample_folder).delivery(ORDER_LINES)
    )
    assert not any(re.search(r"\bExchange", plan_of(df)) for df in outputs)


def test_lag_avoids_skew_on_hot_group(hot_lines):
    order_by = ["product_id", "arrival_id"]
    assert_no_partition_skew(
        with_previous_non_null(hot_lines, order_by, col("arrival_id"), "previous")
    )


def test_monthly_revenue_pushes_filters_to_both_large_scans(spark, sample_folder):
    plan = plan_of(sales.monthly_revenue(spark, sample_folder))
    assert "GreaterThanOrEqual(order_date,2015-01-01)" in plan
    assert "LessThanOrEqual(order_date,2015-01-31)" in plan
    assert "GreaterThanOrEqual(order_id," in plan


def test_monthly_revenue_prunes_fact_partitions_and_columns(spark, small_warehouse):
    revenue = sales.monthly_revenue(spark, small_warehouse)
    assert re.findall(r"load_month#\d+ = (\d+)", plan_of(revenue)) == ["201501"]
    assert scan_schemas(revenue) == [
        "order_date:date,quantity:int,price:decimal(12,2),working_hours:int"
    ]


def test_top_products_use_one_pruned_scan_per_table(spark, sample_folder):
    assert sorted(
        scan_schemas(hypotheses.seasonal_top_products(spark, sample_folder))
    ) == [
        "order_id:bigint,order_date:date",
        "order_id:bigint,product_id:string,quantity:int",
        "product_id:string,product_type_id:string",
        "product_type_id:string,name:string",
    ]


def test_small_batch_validation_does_not_shuffle_stored_tables(spark, small_folder):
    data = Inputs(spark, small_folder)
    large_df = spark.range(10**8)
    headers = large_df.select("id", current_date(), lit("12:00:00")).toDF(
        *data.headers.columns
    )
    with recorded_plans(spark) as plans:
        stage(
            validate_lines(
                data.incoming_lines, headers, large_df.toDF("line_id"), data.products
            )
        )
    assert (
        re.findall(r"(\w+Join) LeftSemi", "".join(plans)) == ["BroadcastHashJoin"] * 2
    )


def test_batch_with_few_old_ids_skips_most_history(spark, warehouse, split_joins):
    num_rows = 4_000_000
    history = spark.range(num_rows - 1, -1, -1, numPartitions=16)
    lines = history.selectExpr("id", "1", "'p'", "1").toDF(*ORDER_LINES.columns)
    warehouse.replace({ORDER_LINES: lines})
    batch = (
        spark.range(5, num_rows, num_rows // 3)
        .union(spark.range(num_rows - 500, num_rows + 9))
        .toDF("line_id")
    )
    matched_df = semi_join_batch(warehouse.read(ORDER_LINES), batch, "line_id")
    assert len(matched_df.collect()) == 503
    assert 0 < rows_scanned(matched_df) < num_rows / 20


def test_delivery_is_scanned_once_and_feed_three_times(
    spark, messy_folder, warehouse, split_joins
):
    data = Inputs(spark, messy_folder)
    with recorded_plans(spark) as plans:
        load_tables(warehouse, data.deliveries(ORDER_LINES))
        stage(
            validate_lines(data.incoming_lines, data.headers, data.lines, data.products)
        )
    scanned = re.findall(r"Location: .*/(\w+)\.parquet", "".join(plans))
    assert (scanned.count("order_lines_csv"), scanned.count("incoming_lines")) == (1, 3)


def test_selective_reports_filter_lines_before_shuffle(spark, sample_folder):
    for report in (modelling.sample_orders_by_month, sales.off_hours_demand):
        partial_agg_pattern = (
            r"HashAggregate.*\n(?:(?!.*Exchange).*\n){0,4}.*BroadcastHashJoin LeftSemi"
        )
        assert re.search(partial_agg_pattern, plan_of(report(spark, sample_folder)))
    assert "GreaterThanOrEqual(order_id," in plan_of(
        steps.filter_month(spark, sample_folder)
    )


@pytest.mark.parametrize(
    "step",
    [
        lambda df: df.withColumn("n", row_number().over(Window.orderBy("id"))),
        lambda df: df.withColumn("n", F.sum("id").over(Window.partitionBy())),
        lambda df: df.join(df.toDF("other"), col("id") < col("other")),
    ],
)
def test_plan_check_rejects_unscalable_step(spark, step):
    with pytest.raises(AssertionError), only_scalable_plans(spark):
        stage(step(spark.range(3)))
