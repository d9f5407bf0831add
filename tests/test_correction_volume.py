"""Lines missing from the fact table are found without a shuffle and appended in bounded tasks."""

from tests.building import create_dataframe
from tests.bulk_data import max_file_rows, generate_headers, generate_lines
from tests.comparison import assert_same_rows
from tests.plans import rows_shuffled
from tillhouse.etl.corrections import backfill_missing_fact_rows
from tillhouse.operators.keys import find_unmatched_rows
from tillhouse.plans.inputs import Inputs
from tillhouse.schemas import CATALOG_TABLES, ORDER_HEADERS, ORDER_LINES, SALES_FACT
from tillhouse.sources.warehouse import Batch


def test_find_unmatched_rows_avoids_shuffle(spark):
    keys = [None, -(2**63), -65, -64, -1, 0, 0, 63, 64, 64, 2**63 - 1]
    left_df, right_df = (
        create_dataframe(spark, "key BIGINT", zip(values))
        for values in (keys, [None, -64, 0, 63, 7])
    )
    unmatched_df = find_unmatched_rows(left_df, right_df, "key")
    assert_same_rows(
        unmatched_df.collect(), list(zip([None, -(2**63), -65, -1, 64, 64, 2**63 - 1]))
    )
    assert rows_shuffled(unmatched_df) == 0


def test_large_backfill_limits_rows_per_file(
    spark, small_folder, settings, small_tasks
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    warehouse = Inputs(spark, small_folder).stock(None, *CATALOG_TABLES)
    headers_df = generate_headers(spark, 10_000)
    lines_df = generate_lines(spark, 20_000)
    warehouse.replace({ORDER_HEADERS: headers_df, ORDER_LINES: lines_df})
    backfill_missing_fact_rows(warehouse, Batch("late"))
    assert_same_rows(
        ORDER_LINES.conform(warehouse.read(SALES_FACT)), lines_df.collect()
    )
    assert max_file_rows(warehouse.read(SALES_FACT)) < 1.5 * small_tasks
