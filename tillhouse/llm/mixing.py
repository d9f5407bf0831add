"""Mix sources to target weights by upsampling or downsampling their documents.

A source's sampling rate is its target divided by its size. Each document gets floor(rate) copies,
plus one if its normalized hash is below the fractional part of the rate. Hashing keeps the sample
deterministic across reruns and task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    floor,
    least,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.columns import text_or_empty, pack_row, tokenize_words
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.skew import join_parent
from tillhouse.sources.scratch import stage


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    `weights` maps sources to weights; unlisted sources get 0. If it is a sequence, weights are
    assigned round-robin to the sources in code-point order, nulls last. The target size of the mix
    is `share` times the corpus size. Each source is capped at `max_repeats` repetitions, and its
    excess is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_repeats) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative."
            )


def plan_mix(
    docs: DataFrame, config: MixConfig = MixConfig(), size: Column | None = None
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size`, `copies`, `source_size`, `target` and `rate`.

    `size` is a row's token count, by default the word count of `text`; null counts as 0. Rows with
    a null source are grouped as one source, and sources of size 0 are not sampled. Duplicate rows
    all count toward the source size and get the same number of copies.
    """
    sized_docs = stage(docs.select(*_size_columns(size)))
    return _with_copy_counts(
        sized_docs, compute_source_rates(sized_docs, config), config
    ).select("doc_id", "source", "size", "copies", "source_size", "target", "rate")


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), size: Column | None = None
) -> DataFrame:
    """Return each input row, unchanged, with the number of copies given by `plan_mix`."""
    sized_docs = docs.select(*_size_columns(size), pack_row())
    plan = _with_copy_counts(
        sized_docs, compute_source_rates(sized_docs, config), config
    )
    return plan.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")


def compute_source_rates(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute `source_size`, `target` and `rate` per `source` from rows with a `size` column."""
    totals = stage(sized_docs.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = _weigh(totals, config.weights)
    cap = col("source_size") * float(config.max_repeats)
    target = least(cap, col("weight") * _size_per_weight(sources, cap, config.share))
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return stage(
        sources.select(*totals.columns, target.alias("target"), rate.alias("rate"))
    )


def _size_columns(size: Column | None) -> list[Column]:
    size = F.size(tokenize_words(text_or_empty())) if size is None else size
    return [col("doc_id"), col("source"), zeroifnull(size.cast("long")).alias("size")]


def _weigh(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    numbered = number_rows(sources, [asc_nulls_last("source")], "place")
    return numbered.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    )


def _size_per_weight(sources: DataFrame, cap: Column, share: float) -> float:
    """Return the size per unit of weight after redistributing the excess from capped sources."""
    unit_size = 0.0
    while True:
        is_capped = cap <= col("weight") * unit_size
        remaining = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_unit_size = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_unit_size is None or next_unit_size <= unit_size:
            return unit_size
        unit_size = next_unit_size


def _with_copy_counts(
    sized_docs: DataFrame, rates: DataFrame, config: MixConfig
) -> DataFrame:
    # Use a non-null join key so that rows with a null source also match.
    join_key = coalesce(concat(lit("="), "source"), lit(""))
    with_rates = join_parent(
        sized_docs.withColumn("key", join_key),
        rates.withColumn("key", join_key).drop("source"),
        "key",
    )
    doc_hash = xxhash64(lit(config.seed), "doc_id", "source", "size")
    uniform_draw = shiftrightunsigned(doc_hash, 11) / 2**53
    base_copies = floor("rate")
    extra_copy = when(uniform_draw < col("rate") - base_copies, 1).otherwise(0)
    return with_rates.withColumn("copies", (base_copies + extra_copy).cast("int"))
