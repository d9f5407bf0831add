"""A batch's exact bitmap is used as long as it is no larger than the approximate prefilter."""

import pytest
from pyspark.sql.functions import col

from tests.bulk_data import generate_lines
from tests.comparison import assert_same_rows
from tests.plans import rows_shuffled
from tillhouse.operators import bitmaps
from tillhouse.operators.keys import semi_join_batch
from tillhouse.sources.scratch import stage

NUM_LINES = 40_000


@pytest.fixture
def scattered(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    return stage(
        generate_lines(spark, NUM_LINES).withColumn("line_id", col("line_id") * 1009)
    )


def test_semi_join_on_sparse_keys_avoids_shuffle(scattered):
    batch_df = stage(scattered.filter("order_id % 10 = 0"))
    matched_df = semi_join_batch(scattered, batch_df, "line_id")
    assert_same_rows(matched_df.collect(), batch_df.collect())
    assert rows_shuffled(matched_df) == 0


def test_oversized_bitmap_falls_back_to_approximate_prefilter(scattered, monkeypatch):
    monkeypatch.setattr(bitmaps, "SIEVE_BITS", 2**16)
    batch_df = stage(scattered.filter("order_id % 10 = 0"))
    matched_df = semi_join_batch(scattered, batch_df, "line_id")
    assert_same_rows(matched_df.collect(), batch_df.collect())
    assert 0 < rows_shuffled(matched_df) < NUM_LINES / 2
