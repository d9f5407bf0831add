"""Link 64-bit fingerprints within a Hamming radius using covering LSH (Pagh, SODA 2016).

Each bit position is labelled with a non-zero vector of `radius + 1` bits. Each such vector v gives
a mask: the positions whose label has an odd dot product with v. The labels of any `radius`
positions are all orthogonal to some v, so two fingerprints that differ only at those positions
agree under its mask.

Members of an oversized bucket differ only outside their mask. Recursively covering those positions
splits the bucket without false negatives and halves the number of bits in which members can differ.
"""

from collections.abc import Iterator
from functools import partial, reduce
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit, xxhash64

from tillhouse.llm.workers import ship_library, rebatch_by_key
from tillhouse.sources.scratch import stage

MAX_BUCKET_SIZE = 2048


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return covering masks that extend `base_mask`, as signed longs.

    For any `radius` bit positions outside `base_mask`, at least one mask excludes them all.
    """
    vectors = range(1, 2 ** (radius + 1))
    # Unit vectors come first, so that every mask gets a position even when few are free.
    labels = sorted(
        Random(0).sample(vectors, len(vectors)), key=lambda v: v.bit_count() > 1
    )
    free_bits = [bit for bit in range(64) if not (base_mask >> bit) & 1]
    bit_labels = [(bit, labels[i % len(labels)]) for i, bit in enumerate(free_bits)]
    masks = (
        base_mask
        | sum(1 << bit for bit, label in bit_labels if (label & vector).bit_count() % 2)
        for vector in vectors
    )
    return [(mask + 2**63) % 2**64 - 2**63 for mask in masks]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all pairs within `radius` bits.

    `fingerprints` must be unique on `fingerprint`. Pairwise comparison is limited to buckets of at
    most `max_bucket_size` members, and each bucket yields fewer edges than it has members.
    """
    if radius < 0 or 2**radius > max_bucket_size:
        raise ValueError("The radius must be between 0 and log2(max_bucket).")
    ship_library(fingerprints.sparkSession)
    masks = lit(covering_masks(radius)).cast("array<long>")
    members = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    return (
        reduce(
            DataFrame.union, _split_oversized_buckets(members, radius, max_bucket_size)
        )
        .select("bucket", "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_find_bucket_edges, radius), "a long, b long")
    )


def _split_oversized_buckets(
    members: DataFrame, radius: int, max_bucket_size: int
) -> Iterator[DataFrame]:
    masked = col("fingerprint").bitwiseAND(col("mask"))
    members = members.select(
        xxhash64("mask", masked).alias("bucket"), "fingerprint", "mask"
    )
    bucket_sizes = members.groupBy("bucket", "mask").count()
    oversized = stage(bucket_sizes.filter(col("count") > max_bucket_size))
    # Safe to collect: the radius and recursion depth bound the mask count, regardless of data size.
    masks = [row.mask for row in oversized.select("mask").distinct().collect()]
    if not masks:
        yield members
        return
    yield members.join(oversized, ["bucket", "mask"], "anti").select(*members.columns)
    refined_masks = members.sparkSession.createDataFrame(
        [(mask, covering_masks(radius, mask)) for mask in masks],
        "mask long, finer array<long>",
    )
    split_members = (
        members.join(oversized, ["bucket", "mask"], "semi")
        .join(broadcast(refined_masks), "mask")
        .select("fingerprint", explode("finer").alias("mask"))
    )
    yield from _split_oversized_buckets(
        stage(split_members.distinct()), radius, max_bucket_size
    )


def _find_bucket_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        bucket_ends = np.searchsorted(buckets, buckets, side="right")
        rows = np.arange(len(batch))
        roots = np.arange(len(batch))
        offset = 1
        while len(rows := rows[rows + offset < bucket_ends[rows]]):
            distances = np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            )
            matched_rows = rows[distances <= radius]
            _union_sets(roots, matched_rows, matched_rows + offset)
            offset += 1
        non_root_rows = np.flatnonzero(fingerprints != fingerprints[roots])
        yield pa.record_batch(
            {"a": fingerprints[non_root_rows], "b": fingerprints[roots[non_root_rows]]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each pair of rows in place, with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        a = roots[left[is_disjoint]]
        b = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
