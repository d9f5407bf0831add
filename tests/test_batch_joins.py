"""Test that a left join to a large batch with sparse keys avoids shuffling most unmatched rows."""

import pytest
from pyspark.sql.functions import expr

from tests.bulk_data import generate_lines
from tests.comparison import assert_same_rows
from tests.plans import rows_shuffled
from tillhouse.operators import bitmaps
from tillhouse.operators.keys import join_batch
from tillhouse.sources.scratch import stage

NUM_LINES = 20_000


@pytest.mark.parametrize("sieve_bits", [bitmaps.SIEVE_BITS, 2**14])
def test_join_batch_shuffles_few_rows(
    spark, settings, monkeypatch, small_tasks, sieve_bits
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    monkeypatch.setattr(bitmaps, "SIEVE_BITS", sieve_bits)
    duplicate_or_null_key = expr("nullif(order_id, 0) * 1009")
    lines = stage(
        generate_lines(spark, NUM_LINES).withColumn("line_id", duplicate_or_null_key)
    )
    batch = stage(
        lines.filter("order_id % 20 = 0").selectExpr("line_id", "-order_id AS mark")
    )
    joined_df = join_batch(lines, batch, "line_id")
    assert_same_rows(
        joined_df.collect(), lines.join(batch, "line_id", "left").collect()
    )
    assert rows_shuffled(joined_df) < NUM_LINES / 2
