"""Test attaching flags to a large batch by ID without shuffling the batch."""

import pytest

from tests.building import create_dataframe
from tests.comparison import assert_same_rows
from tests.plans import rows_shuffled
from tillhouse.operators import bitmaps
from tillhouse.operators.keys import BatchKeys


@pytest.mark.parametrize(
    "sieve_bits, stays_in_place", [(bitmaps.SIEVE_BITS, True), (64, False)]
)
def test_attach_flag_matches_left_join(
    spark, settings, monkeypatch, sieve_bits, stays_in_place
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(bitmaps, "SIEVE_BITS", sieve_bits)
    ids = [None, -(2**63), -1, 0, 0, 1, 2, 63, 64, 2**63 - 1]
    batch = create_dataframe(spark, "arrival_id BIGINT, line_id BIGINT", enumerate(ids))
    flag_rows = [
        (None, False),
        (-(2**63), True),
        (-1, False),
        (0, False),
        (1, True),
        (63, True),
    ]
    flags = create_dataframe(spark, "line_id BIGINT, taken BOOLEAN", flag_rows)
    flagged_df = BatchKeys(batch, "line_id", "arrival_id").attach_flag(
        batch, flags, "taken"
    )
    expected = batch.join(flags, "line_id", "left").select(*flagged_df.columns)
    assert_same_rows(flagged_df.collect(), expected.collect())
    assert (rows_shuffled(flagged_df) == 0) == stays_in_place
