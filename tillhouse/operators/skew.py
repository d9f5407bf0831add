"""Skew handling: three ways to keep a hot key, such as a very large order, out of a single task.

`join_parent` isolates hot keys and joins them by broadcast. `join_salted` salts them, which scans
the rows only once. `with_group_summary` salts every key. All are exact, and none relies on a
partition being large enough for adaptive query execution to detect the skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.operators.ranges import join_in_ranges

SALT_BUCKETS = 1024

# Approximate row count at which a key is hot. At most `MAX_HOT_KEYS` parent rows are broadcast.
HOT_ROWS = 10_000
MAX_HOT_KEYS = 1000

# Fraction of rows sampled to detect hot keys. Affects the join strategy only, never results.
PROBED_SHARE = 0.002


def join_parent(
    rows: DataFrame,
    parent: DataFrame,
    key: str,
    how: str = "inner",
    probe: DataFrame | None = None,
    in_ranges: bool = False,
) -> DataFrame:
    """Perform a skew-aware `inner` or `left` join to a `parent` that is unique on `key`.

    Spark broadcasts a small parent automatically. Otherwise, rows with a hot or null key are
    broadcast-joined to their few parent rows, and only the remaining rows are shuffled.
    `probe` may be a DataFrame with the same keys as `rows` that is cheaper to scan for hot keys.
    With `in_ranges`, the shuffle join uses `join_in_ranges`, which also scans the parent's keys.
    """
    if fits_broadcast(parent):
        return rows.join(parent, key, how)

    def shuffle_join(subset: DataFrame) -> DataFrame:
        if in_ranges:
            return join_in_ranges(subset, parent, key, how, (probe or rows, parent))
        return subset.join(parent, key, how)

    hot_keys = _detect_hot_keys(probe or rows, key)
    if not hot_keys:
        return shuffle_join(rows)
    in_hot_keys = col(key).isin([value for value in hot_keys if value is not None])
    is_hot = col(key).isNull() | in_hot_keys
    hot_joined = rows.filter(is_hot).join(
        broadcast(parent.filter(in_hot_keys)), key, how
    )
    return shuffle_join(rows.filter(~is_hot)).unionByName(hot_joined)


def join_salted(
    rows: DataFrame, parent: DataFrame, key: str, hot: list, identity: str
) -> DataFrame:
    """Left join to `parent`, salting rows with a `hot` or null key by a hash of `identity`."""
    if not hot:
        return rows.join(parent, key, "left")
    is_hot = col(key).isNull() | col(key).isin(
        [value for value in hot if value is not None]
    )
    num_salts = when(is_hot, SALT_BUCKETS).otherwise(1).cast("bigint")
    salted = rows.withColumn("_salt", pmod(xxhash64(identity), num_salts))
    replicated = parent.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def with_group_summary(
    rows: DataFrame, key: str, identity: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Add per-`key` aggregates to each row, like a window function but resistant to skew.

    Rows are salted by `identity`, the columns that distinguish them. Each summary is replicated
    only to the salts that occur for its key, so a single-row key needs one copy, and a hot key is
    spread over `SALT_BUCKETS` tasks. Rows with a null key get nulls.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(*identity), SALT_BUCKETS))
    summaries = (
        salted.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(*aggregates, collect_set("_salt").alias("_salt"))
    )
    replicated = summaries.withColumn("_salt", explode("_salt"))
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the planner's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def select_hot_keys(counts: DataFrame, key: str, sample_fraction: float = 1.0) -> list:
    """Return the hot keys, given each key's `count` in a `sample_fraction` of the rows."""
    hot_counts = counts.filter(col("count") >= HOT_ROWS * sample_fraction)
    return [
        row[key]
        for row in hot_counts.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


def _detect_hot_keys(rows: DataFrame, key: str) -> list:
    counts = rows.select(key).sample(PROBED_SHARE, seed=0).groupBy(key).count()
    return select_hot_keys(counts, key, PROBED_SHARE)
