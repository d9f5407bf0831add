"""Test that pair counting uses bounded memory regardless of the number of sets per task."""

import tracemalloc
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest

from tillhouse.operators.cooccurrence import pair_counts

NUM_SETS = 1_500_000


@pytest.mark.parametrize("batch_rows", [10_000, NUM_SETS])
def test_pair_counting_uses_bounded_memory_per_task(spark, batch_rows):
    mock_df = MagicMock()
    pair_counts(mock_df, "members")
    count_partition, _ = mock_df.select().where().mapInArrow.call_args.args
    items = pa.array([f"item_{n:03}" for n in range(20)]).take(
        np.arange(2 * NUM_SETS) % 20
    )
    table = pa.table(
        {"members": pa.ListArray.from_arrays(np.arange(NUM_SETS + 1) * 2, items)}
    )

    tracemalloc.start()
    output_batches = count_partition(table.to_batches(batch_rows))
    total_pairs = sum(sum(batch["together"].to_pylist()) for batch in output_batches)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert total_pairs == 3 * NUM_SETS
    assert peak_bytes < 24 * 2**20
