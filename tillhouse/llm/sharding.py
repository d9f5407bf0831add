"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

A bucket holds the rows whose hash starts with its prefix. Only oversized buckets split, on the next
hash bit, so adding documents leaves all other shards unchanged. A shard id is a leading 1 bit
followed by the prefix: shard 1 is the whole corpus, and shard n splits into 2n and 2n + 1.

The directory is indexed by the hash prefix at the minimum shard depth. Each slot therefore lists a
few complete shards, and a single shuffle by slot serves both the lookup join and the write.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillhouse.llm.columns import text_or_empty, pack_row
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.skew import fits_broadcast
from tillhouse.sources.scratch import release, restage, stage

MAX_SHARD_BYTES = 16 * 2**20

# A hash doubles as a bucket id at this depth, so right-shifting it gives its ancestor bucket ids.
_HASH_BITS = 62
_LEVELS_PER_PASS = 12


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add `shard_id`, `shard_bytes` and `shard_slot`, replacing existing columns with these names.

    Rows are hashed by `doc_id` and text, and sized by the UTF-8 byte length of their text (0 if
    null). No rows are dropped. Duplicate rows share a shard unless they would overflow it, in which
    case they are salted across shards. A shard exceeds `max_bytes` only if it consists of a single
    oversized row.
    """
    rows = docs.select(
        _hash(col("doc_id"), text_or_empty()).alias("hash"),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        pack_row(),
    )
    shards = _split_oversized_buckets(rows, max_bytes)
    oversized = shards.filter((col("n_bytes") > max_bytes) & (col("n_rows") > 1))
    if not oversized.isEmpty():
        rows = _salt_duplicates(rows, oversized.select(col("lowest").alias("hash")))
        shards = _split_oversized_buckets(rows, max_bytes)

    slot_depth = lit(shards.agg(F.min("depth")).first()[0] or 0)
    rows_with_slot = rows.withColumn("slot", _ancestor_bucket(slot_depth, col("hash")))
    shard = F.filter(
        "shards", lambda s: s.bucket == _ancestor_bucket(s.depth, col("hash"))
    )[0]
    assigned_row = (
        col("row")
        .withField("shard_id", shard.bucket)
        .withField("shard_bytes", shard.n_bytes)
    )
    joined = rows_with_slot.join(_build_shard_lookup(shards, slot_depth), "slot")
    joined = joined.select(assigned_row.dropFields("shard_slot").alias("row"), "slot")
    return joined.select("row.*", col("slot").alias("shard_slot"))


def write_shards(assigned: DataFrame, folder: str) -> DataFrame:
    """Write each shard as one Parquet file under `<folder>/shard_id=<id>` and read them all back.

    `shard_slot` is not written. Spark skips the shuffle if the lookup join has already partitioned
    the rows by slot.
    """
    rows = assigned.repartition("shard_slot").drop("shard_slot")
    rows.write.partitionBy("shard_id").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _hash(*cols: Column) -> Column:
    return shiftrightunsigned(xxhash64(*cols), 64 - _HASH_BITS).bitwiseOR(
        1 << _HASH_BITS
    )


def _ancestor_bucket(
    depth: Column, bucket: Column, bucket_depth: Column | int = _HASH_BITS
) -> Column:
    return call_function("shiftright", bucket, bucket_depth - depth)


def _split_oversized_buckets(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Split oversized buckets, several levels per pass, and return the resulting leaf buckets."""
    pending = stage(rows.select("hash", "n_bytes"))
    leaves = []
    needs_split = (col("n_bytes") > max_bytes) & (col("lowest") != col("highest"))
    sibling_window = Window.partitionBy(shiftright("bucket", 1))
    parent_needs_split = (F.sum("n_bytes").over(sibling_window) > max_bytes) & (
        F.min("lowest").over(sibling_window) != F.max("highest").over(sibling_window)
    )
    for min_depth in range(0, _HASH_BITS + 1, _LEVELS_PER_PASS):
        max_depth = min(min_depth + _LEVELS_PER_PASS - 1, _HASH_BITS)
        buckets = _aggregate_buckets(pending, min_depth, max_depth).withColumn(
            "reached", parent_needs_split
        )
        buckets = stage(buckets.filter(col("reached") | (col("depth") == 0)))
        leaves.append(buckets.filter(~needs_split))
        oversized = buckets.filter(needs_split & (col("depth") == max_depth)).select(
            "bucket"
        )
        if oversized.isEmpty():
            break
        in_bucket = _ancestor_bucket(lit(max_depth), col("hash")) == col("bucket")
        pending = restage(pending.join(oversized, in_bucket, "semi"), pending)
    release(pending)
    return reduce(DataFrame.union, leaves)


def _aggregate_buckets(rows: DataFrame, first: int, last: int) -> DataFrame:
    """Aggregate non-empty buckets at depths `first` through `last`, rolling up from the deepest."""
    aggs = [
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("n_rows").alias("n_rows"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    return (
        rows.withColumns(
            {"n_rows": lit(1), "lowest": col("hash"), "highest": col("hash")}
        )
        .groupBy(_ancestor_bucket(lit(last), col("hash")).alias("deepest"))
        .agg(*aggs)
        .withColumn("depth", explode(sequence(lit(first), lit(last))))
        .groupBy(
            "depth",
            _ancestor_bucket(col("depth"), col("deepest"), last).alias("bucket"),
        )
        .agg(*aggs)
    )


def _build_shard_lookup(shards: DataFrame, slot_depth: Column) -> DataFrame:
    """Build the `slot` to `shards` lookup table for a hash join, which avoids sorting the rows."""
    slot = _ancestor_bucket(slot_depth, col("bucket"), col("depth")).alias("slot")
    shard_list = collect_list(struct("bucket", "depth", "n_bytes")).alias("shards")
    lookup = stage(shards.groupBy(slot).agg(shard_list))
    return lookup if fits_broadcast(lookup) else lookup.hint("shuffle_hash")


def _salt_duplicates(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    duplicates = rows.join(hashes, "hash", "semi")
    duplicates = stage(duplicates.withColumn("copy", monotonically_increasing_id()))
    salted = number_rows(duplicates, ["hash", "copy"], "number").select(
        _hash(col("hash"), col("number")).alias("hash"), "n_bytes", "row"
    )
    return rows.join(hashes, "hash", "anti").unionByName(salted)
