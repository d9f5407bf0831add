"""The fact table build shuffles each line once, bounds partition sizes and writes compact files."""

from tests.bulk_data import max_partition_rows, generate_headers, generate_lines
from tests.plans import rows_shuffled
from tillhouse.etl.fact import build_clustered_fact
from tillhouse.plans.inputs import Inputs
from tillhouse.schemas import ORDER_LINES
from tillhouse.sources.scratch import stage

NUM_LINES = 20_000


def test_lines_are_shuffled_once_into_bounded_partitions(
    spark, small_folder, settings, small_tasks
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    inputs = Inputs(spark, small_folder)
    num_orders = NUM_LINES // 2
    order_dfs = generate_headers(spark, num_orders), generate_lines(spark, NUM_LINES)
    fact_df = build_clustered_fact(*order_dfs, inputs.products, inputs.product_types)
    assert sorted(row.line_id for row in fact_df.collect()) == list(range(NUM_LINES))
    assert rows_shuffled(fact_df) == NUM_LINES + num_orders
    assert max_partition_rows(fact_df) <= small_tasks


def test_partition_size_is_bounded_for_low_cardinality_order_ids(
    spark, small_folder, settings, small_tasks
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "32k"})
    inputs = Inputs(spark, small_folder)
    lines_df = generate_lines(spark, NUM_LINES)
    lines_df = stage(lines_df.withColumn("order_id", lines_df.order_id % 10))
    fact_df = build_clustered_fact(
        generate_headers(spark, 10), lines_df, inputs.products, inputs.product_types
    )
    assert max_partition_rows(fact_df) < 1.5 * small_tasks


def test_replaced_data_uses_under_three_bytes_per_row(spark, warehouse):
    lines_df = generate_lines(spark, 10 * NUM_LINES)
    warehouse.replace({ORDER_LINES: lines_df})
    warehouse.replace({ORDER_LINES: lines_df.limit(1)})
    assert 0 < warehouse.reclaim()[ORDER_LINES.name] < 3 * lines_df.count()
