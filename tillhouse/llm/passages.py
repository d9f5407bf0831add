"""Reconstruct maximal repeats from the fragments found within individual pieces.

Fragments that are consecutive in every occurrence are chained without reading the texts. A chain
can still end early when the next fragment also occurs elsewhere, so each chain is then extended
for as long as its own occurrences match. Chains that extend to the same passage are deduplicated.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    inline,
    lit,
    reverse,
    struct,
    substring,
)

from tillhouse.llm.suffix_array import common_prefix_length
from tillhouse.operators.keys import split_by_existence
from tillhouse.operators.skew import join_parent
from tillhouse.sources.scratch import release, restage, stage

# Bytes initially compared on each side of a chain, and the growth factor if a side fully matches.
_INITIAL_CONTEXT_BYTES = 32
_CONTEXT_GROWTH_FACTOR = 32


def merge_repeat_fragments(
    fragments: DataFrame, texts: DataFrame, min_bytes: int
) -> DataFrame:
    """Merge fragments into maximal repeats, returning one row per occurrence.

    Both `fragments` and the result have `repeat_id`, `n_bytes`, `n_occurrences`, `doc_id` and
    `start`. A fragment's `doc_id` and `digest` form the join key to the `bytes` in `texts`.
    """
    text_key = struct("doc_id", "digest").alias("text")
    chains = stage(_chain_fragments(fragments.withColumn("text", text_key), min_bytes))
    start = col("first.start") - col("before")
    n_bytes = (col("before") + col("n_bytes") + col("after")).alias("n_bytes")
    extended_chains = stage(
        _compute_shared_context(chains.distinct(), texts.select(text_key, "bytes"))
        .groupBy("first.text", start, n_bytes)
        .agg(F.min(struct("repeat_id", "before")).alias("chain"))
        .select("chain.*", "n_bytes")
    )
    return (
        join_parent(chains.drop("n_bytes"), extended_chains, "repeat_id")
        .withColumn("start", col("start") - col("before"))
        .select("repeat_id", "n_bytes", "n_occurrences", "text.doc_id", "start")
    )


def _chain_fragments(fragments: DataFrame, min_bytes: int) -> DataFrame:
    """Return the occurrences of each chain, keyed by the `repeat_id` of its first fragment."""
    keys = ["text", "n_occurrences"]
    fragments = fragments.withColumn("end", col("start") + col("n_bytes"))
    next_start = (col("end") - min_bytes + 1).alias("start")
    links = stage(
        fragments.select(*keys, next_start, col("repeat_id").alias("before"))
        .join(fragments, [*keys, "start"])
        .groupBy("before", col("repeat_id").alias("after"), "n_occurrences")
        .count()
        .filter(col("count") == col("n_occurrences"))
    )
    # Chains with equal occurrence counts cannot nest, so a text's heads and tails pair up in order.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("start", "end"))

    def find_unlinked(side: str) -> DataFrame:
        _, unlinked = split_by_existence(
            fragments, links.select(side).toDF("repeat_id"), "repeat_id"
        )
        return unlinked.withColumn("order", row_number)

    heads = find_unlinked("after").drop("end")
    tails = find_unlinked("before").select(*keys, "order", "end")
    n_bytes = (col("end") - col("start")).alias("n_bytes")
    return heads.join(tails, [*keys, "order"]).select(
        "repeat_id", n_bytes, *keys, "start"
    )


def _compute_shared_context(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each chain's `first` occurrence and the length of the context all occurrences share.

    `before` and `after` are in bytes. The common prefix of a set of strings equals that of its
    minimum and maximum, so even a very frequent chain is reduced to two strings per side before
    the shuffle.
    """
    prefix_length = arrow_udf(_common_prefix_lengths, "long")
    length_aggs = [
        prefix_length(F.min(side), F.max(side)).alias(side)
        for side in ("before", "after")
    ]
    occurrence = struct("repeat_id", "start", "n_bytes")
    resolved = []
    context_bytes = _INITIAL_CONTEXT_BYTES
    while True:
        occurrences = chains.groupBy("text").agg(
            collect_list(occurrence).alias("places")
        )
        texts = restage(
            texts.drop("places").join(occurrences.hint("shuffle_hash"), "text"), texts
        )
        shared_lengths = stage(
            texts.select("text", "bytes", inline("places"))
            .select(
                "repeat_id",
                "n_bytes",
                "text",
                "start",
                *_context_columns(context_bytes)
            )
            .groupBy("repeat_id", "n_bytes")
            .agg(F.min(struct("text", "start")).alias("first"), *length_aggs)
        )
        needs_more_context = F.greatest("before", "after") == context_bytes
        resolved.append(shared_lengths.filter(~needs_more_context))
        unresolved = shared_lengths.filter(needs_more_context).select("repeat_id")
        if unresolved.isEmpty():
            release(texts)
            return reduce(DataFrame.union, resolved)
        chains = stage(join_parent(chains, unresolved, "repeat_id"))
        context_bytes = context_bytes * _CONTEXT_GROWTH_FACTOR


def _context_columns(context_bytes: int) -> list[Column]:
    """Return up to `context_bytes` bytes `before` (reversed) and `after` an occurrence, as hex."""
    start = col("start")
    end = col("start") + col("n_bytes")
    n_before = F.least(start, lit(context_bytes))
    before = substring(
        "bytes", (start - n_before + 1).cast("int"), n_before.cast("int")
    )
    after = substring("bytes", (end + 1).cast("int"), lit(context_bytes))
    return [reverse(F.hex(before)).alias("before"), F.hex(after).alias("after")]


def _common_prefix_lengths(least: pa.Array, greatest: pa.Array) -> pa.Array:
    pairs = zip(least.to_pylist(), greatest.to_pylist())
    return pa.array(
        [common_prefix_length(a.encode(), b.encode()) // 2 for a, b in pairs],
        pa.int64(),
    )
