"""Test that primary key enforcement does not shuffle rows with unique keys."""

from tests.bulk_data import to_incoming_lines, generate_lines
from tests.comparison import assert_same_rows
from tests.plans import rows_shuffled
from tillhouse.operators.keys import enforce_primary_key
from tillhouse.sources.scratch import stage

NUM_LINES = 10_000


def test_shuffles_only_duplicate_key_rows_without_broadcast(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines = to_incoming_lines(generate_lines(spark, NUM_LINES))
    duplicates = lines.filter("line_id % 100 = 0").withColumn(
        "arrival_id", lines.arrival_id + NUM_LINES
    )
    valid_df, rejected_df = enforce_primary_key(
        stage(lines.union(duplicates)), "line_id", ["arrival_id"]
    )
    assert_same_rows(valid_df.collect(), lines.collect())
    assert_same_rows(rejected_df.select(*lines.columns), duplicates.collect())
    assert rows_shuffled(valid_df) < NUM_LINES / 10
