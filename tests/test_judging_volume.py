"""Validating a large feed joins deduplication results only to lines with duplicate IDs."""

from tests.bulk_data import to_incoming_lines, generate_lines
from tests.plans import rows_shuffled
from tillhouse.intake.judging import validate_lines
from tillhouse.plans.inputs import Inputs


def test_validation_shuffles_unique_lines_once(spark, small_folder, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inputs = Inputs(spark, small_folder)
    num_lines = 4000
    incoming_df = to_incoming_lines(generate_lines(spark, num_lines, first=1000))
    duplicates_df = incoming_df.filter("line_id < 1010").withColumn(
        "arrival_id", incoming_df.arrival_id + num_lines
    )
    results_df = validate_lines(
        incoming_df.union(duplicates_df), inputs.headers, inputs.lines, inputs.products
    )
    statuses = [row.status for row in sorted(results_df.collect())]
    assert statuses == ["accepted"] * num_lines + ["duplicate_key"] * 10
    assert rows_shuffled(results_df) < 2 * num_lines
