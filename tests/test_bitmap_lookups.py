"""Test joining a stored table to a batch too large to broadcast, without a full table shuffle."""

import pytest
from pyspark.sql.functions import col

from tests.bulk_data import generate_lines
from tests.comparison import assert_same_rows
from tests.plans import rows_shuffled
from tillhouse.operators.keys import join_batch, semi_join_batch
from tillhouse.sources.scratch import stage

NUM_LINES = 40_000


@pytest.fixture
def lines(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    return generate_lines(spark, NUM_LINES)


@pytest.mark.parametrize("spacing", [1, 1_000_003])
def test_semi_join_shuffles_few_unmatched_rows(lines, spacing):
    stored_df = stage(lines.withColumn("line_id", col("line_id") * spacing))
    batch = stage(stored_df.filter("order_id % 10 = 0"))
    matched_df = semi_join_batch(stored_df, batch, "line_id")
    assert_same_rows(matched_df.collect(), batch.collect())
    assert rows_shuffled(matched_df) < NUM_LINES / 2


def test_left_join_avoids_shuffling_unmatched_rows(lines):
    batch = stage(
        lines.filter("line_id % 10 = 0").selectExpr("line_id", "-line_id AS mark")
    )
    joined_df = join_batch(lines, batch, "line_id")
    assert_same_rows(
        joined_df.collect(), lines.join(batch, "line_id", "left").collect()
    )
    assert rows_shuffled(joined_df) < NUM_LINES / 2
