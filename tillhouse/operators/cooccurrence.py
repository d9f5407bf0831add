"""Count item co-occurrences without exploding each set into pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, inline, size, struct

# Input bytes a task processes per block; memory use is several times this. Spark aggregates a
# task's blocks map-side, so the block size affects neither the shuffle size nor the result.
BLOCK_BYTES = 4 * 1024 * 1024


def cooccurrence_counts(
    df: DataFrame, column: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `pair_counts` with each pair in both directions, mirrored only after aggregation."""
    pairs = pair_counts(df, column, block_bytes)
    mirrored = struct(col("partner").alias("item"), col("item").alias("partner"))
    both_directions = array_distinct(array(struct("item", "partner"), mirrored))
    return pairs.select(inline(both_directions), "together")


def pair_counts(
    df: DataFrame, column: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Count the rows whose array of distinct strings contains both `item` and `partner`.

    Exact counts are returned in `together`. Each pair appears once, with the smaller value as
    `item`, and each item is also paired with itself to give its own count.

    This is the product of the sparse set-by-item matrix with its transpose. Each task computes the
    product for its own blocks of sets, one item at a time, and Spark sums the partial counts. The
    shuffle carries one count per distinct pair and task, regardless of the number or size of sets.
    """

    # Self-contained, so that executors do not need this package installed.
    def count_block(block: pa.Array) -> Iterator[pa.RecordBatch]:
        items = block.flatten().unique().sort()
        codes = pc.index_in(block.flatten(), items).to_numpy()
        sizes = block.value_lengths().to_numpy()
        encoded_sets = pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(sizes)), codes
        )
        set_ids_by_item = np.repeat(np.arange(len(block)), sizes)[
            np.argsort(codes, kind="stable")
        ]
        end_offsets = np.cumsum(np.bincount(codes))
        for code, set_ids in enumerate(np.split(set_ids_by_item, end_offsets[:-1])):
            partner_codes = encoded_sets.take(set_ids).flatten().to_numpy()
            partners, counts = np.unique(
                partner_codes[partner_codes >= code], return_counts=True
            )
            columns = [
                items.take(np.full(len(partners), code)),
                items.take(partners),
                counts,
            ]
            yield pa.record_batch(columns, ["item", "partner", "together"])

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        for batch in batches:
            step = max(1, len(batch) * block_bytes // max(1, batch.nbytes))
            yield from (
                batch.column(0).slice(start, step)
                for start in range(0, len(batch), step)
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, pending_bytes = [], 0
        for chunk in split_batches(batches):
            pending.append(chunk)
            pending_bytes += chunk.nbytes
            if pending_bytes >= block_bytes:
                yield from count_block(pa.concat_arrays(pending))
                pending, pending_bytes = [], 0
        if pending:
            yield from count_block(pa.concat_arrays(pending))

    return (
        df.select(column)
        .filter(size(column) > 0)
        .mapInArrow(count_partition, "item STRING, partner STRING, together BIGINT")
        .groupBy("item", "partner")
        .agg(F.sum("together").alias("together"))
    )
