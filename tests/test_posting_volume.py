"""Test that a large batch is written to the fact table by tasks of bounded size."""

from tests.bulk_data import to_incoming_lines, max_file_rows, generate_lines
from tillhouse.intake.lines import ingest_lines
from tillhouse.schemas import SALES_FACT
from tillhouse.sources.warehouse import Batch


def test_large_batch_write_is_split_across_tasks(
    spark, small_warehouse, settings, small_tasks
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    ingest_lines(
        small_warehouse,
        to_incoming_lines(generate_lines(spark, 20_000, 1000)),
        Batch("large"),
    )
    written_df = small_warehouse.read_feed(SALES_FACT, "large")
    assert written_df.count() == 20_000
    assert max_file_rows(written_df) < 1.5 * small_tasks
