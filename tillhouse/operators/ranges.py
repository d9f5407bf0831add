"""Range-partitioned joins and sorts whose partition size does not grow with the tables.

Spark sizes tasks by compressed bytes, and ids compress so well that one task can get more rows than
it can sort in memory. Here the number of partitions is derived from the row count instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
    spark_partition_id,
    when,
    zeroifnull,
)

ROWS_PER_TASK = 1_000_000

# Approximate sample size per range for choosing bounds. Affects partitioning only, never results.
KEYS_PER_RANGE = 2000

# Data counts as sorted if this fraction of its runs, each `2**RUN_BITS` rows, have ascending keys.
RUN_BITS = 12
MIN_SORTED_FRACTION = 0.9


def join_in_ranges(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    probes: Sequence[DataFrame] = (),
) -> DataFrame:
    """Join with both sides range-partitioned by key, at about `ROWS_PER_TASK` rows per partition.

    Adjacent keys are co-located, so the shuffle compresses well and the result is clustered by key.
    `probes` may be two DataFrames with the same keys as each side that are cheaper to scan.
    """
    left_keys, right_keys = (side.select(key) for side in probes or (left, right))
    bounds = _compute_range_bounds(left_keys.union(right_keys), key)
    if not bounds:
        return left.join(right, key, how)
    return (
        _partition_by_bounds(left, key, bounds)
        .join(_partition_by_bounds(right, key, bounds), [key, "_range"], how)
        .drop("_range")
    )


def cluster_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Cluster rows so that each page of the written files covers a narrow key range.

    Small partitions are sorted without a shuffle. Large ones are left as is if already sorted, and
    otherwise repartitioned into ranges that are small enough to sort.
    """
    indexed = rows.select(
        key,
        spark_partition_id().alias("_task"),
        monotonically_increasing_id().alias("_place"),
    )
    is_sorted = (min_by(key, "_place") == F.min(key)) & (
        max_by(key, "_place") == F.max(key)
    )
    max_partition_rows, total_rows, sorted_rows = (
        indexed.groupBy("_task", shiftright("_place", RUN_BITS))
        .agg(
            count("*").alias("rows"),
            when(is_sorted, count("*")).otherwise(0).alias("rising"),
        )
        .groupBy("_task")
        .agg(F.sum("rows").alias("rows"), F.sum("rising").alias("rising"))
        .agg(zeroifnull(F.max("rows")), F.sum("rows"), F.sum("rising"))
        .first()
    )
    if max_partition_rows <= ROWS_PER_TASK:
        return rows.sortWithinPartitions(key)
    if sorted_rows >= MIN_SORTED_FRACTION * total_rows:
        return rows
    return repartition_into_ranges(rows, [key], total_rows).sortWithinPartitions(key)


def repartition_into_ranges(
    rows: DataFrame, order_by: Sequence[str], total_rows: int
) -> DataFrame:
    """Range-partition about `total_rows` rows into partitions that are small enough to sort."""
    if total_rows <= ROWS_PER_TASK:
        return rows.repartitionByRange(*order_by)
    return rows.repartitionByRange(_task_count(rows, total_rows), *order_by)


def _task_count(rows: DataFrame, total_rows: int) -> int:
    return max(
        math.ceil(total_rows / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def _compute_range_bounds(keys: DataFrame, key: str) -> list:
    """Return the inclusive upper bound of each range but the last; empty if one task is enough."""
    total_rows = keys.count()
    if total_rows <= ROWS_PER_TASK:
        return []
    num_partitions = _task_count(keys, total_rows)
    sampled_keys = keys.sample(
        min(1.0, num_partitions * KEYS_PER_RANGE / total_rows), seed=0
    )
    quantiles = [i / num_partitions for i in range(1, num_partitions)]
    (bounds,) = sampled_keys.agg(
        percentile_approx(key, quantiles, 100 * num_partitions)
    ).first()
    return list(dict.fromkeys(bounds or ()))


def _partition_by_bounds(rows: DataFrame, key: str, bounds: list) -> DataFrame:
    """Repartition rows by their `_range` index, found by a binary search over `bounds`."""
    upper_bounds = lit(bounds)
    range_id = col("_range")
    rows = rows.withColumn("_range", lit(0))
    # Use one projection per step: Spark would inline a single expression into the join's filters.
    for step in (2**bit for bit in reversed(range(len(bounds).bit_length()))):
        exceeds_bound = get(upper_bounds, range_id + step - 1) < col(key)
        rows = rows.withColumn(
            "_range", range_id + when(exceeds_bound, step).otherwise(0)
        )
    return rows.repartitionById(len(bounds) + 1, "_range")
