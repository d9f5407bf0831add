"""Test that rebuilding a month shuffles only its lines, even if order ids interleave across months."""

from pyspark.sql.functions import expr

from tests.bulk_data import generate_headers, generate_lines
from tests.comparison import assert_same_rows
from tests.plans import rows_shuffled_by_job
from tillhouse.etl.corrections import rebuild_fact_month
from tillhouse.plans.inputs import Inputs
from tillhouse.schemas import CATALOG_TABLES, ORDER_HEADERS, ORDER_LINES, SALES_FACT

NUM_LINES = 24_000


def test_month_rebuild_does_not_shuffle_other_months(spark, small_folder, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    warehouse = Inputs(spark, small_folder).stock(None, *CATALOG_TABLES)
    round_robin_date = expr("make_date(2015, int(1 + order_id % 12), 1)")
    headers_df = generate_headers(spark, NUM_LINES // 2).withColumn(
        "order_date", round_robin_date
    )
    lines_df = generate_lines(spark, NUM_LINES)
    warehouse.replace({ORDER_HEADERS: headers_df, ORDER_LINES: lines_df})
    shuffled_rows = rows_shuffled_by_job(
        spark, lambda: rebuild_fact_month(warehouse, 1, 2015)
    )
    january_df = lines_df.filter("order_id % 12 = 0")
    assert_same_rows(
        ORDER_LINES.conform(warehouse.read(SALES_FACT)), january_df.collect()
    )
    assert shuffled_rows < NUM_LINES / 4
