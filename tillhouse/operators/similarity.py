"""Exact set-similarity joins using prefix filtering (Xiao et al., WWW 2008)."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    posexplode,
    sort_array,
    struct,
)

from tillhouse.operators.skew import with_group_summary
from tillhouse.sources.scratch import stage


def similarity_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges `(a, b)` connecting all `id`s whose `members` meet a Jaccard `threshold`.

    Identical sets are linked only to their smallest id and compared once, so duplicates add no
    candidate pairs. Empty and null sets never match.
    """
    grouped = stage(
        with_group_summary(
            sets.filter(F.size("members") > 0).withColumn(
                "members", sort_array("members")
            ),
            "members",
            identity=["id"],
            aggregates=[F.min("id").alias("first_id")],
        )
    )
    is_first = col("id") == col("first_id")
    duplicates = grouped.filter(~is_first).select(
        col("first_id").alias("a"), col("id").alias("b")
    )
    return duplicates.unionByName(_similar_pairs(grouped.filter(is_first), threshold))


def _similar_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find every similar pair, comparing only sets that share one of their rarest members.

    With members sorted by ascending frequency, two sets with enough overlap must share a member in
    their prefixes. Frequent members sort last, so they rarely generate candidate pairs.
    """
    sorted_sets = stage(_sort_members_by_rarity(sets))
    overlap_fraction = threshold / (1 + threshold)
    smaller = _explode_prefix_members(sorted_sets, 2 * overlap_fraction).alias("a")
    larger = _explode_prefix_members(sorted_sets, threshold).alias("b")
    min_overlap = _min_overlap_size(overlap_fraction, col("a.size") + col("b.size"))
    return (
        smaller.join(larger, "member")
        .filter(struct("a.size", "a.id") < struct("b.size", "b.id"))
        .filter(least("a.remaining", "b.remaining") >= min_overlap)
        .filter(F.size(array_intersect("a.members", "b.members")) >= min_overlap)
        .select(col("a.id").alias("a"), col("b.id").alias("b"))
        .distinct()
    )


def _sort_members_by_rarity(sets: DataFrame) -> DataFrame:
    member_frequencies = with_group_summary(
        sets.select("id", explode("members").alias("member")),
        "member",
        identity=["id"],
        aggregates=[count("*").alias("frequency")],
    )
    sorted_members = sort_array(collect_list(struct("frequency", "member")))
    return member_frequencies.groupBy("id").agg(
        sorted_members["member"].alias("members")
    )


def _explode_prefix_members(
    sorted_sets: DataFrame, overlap_fraction: Fraction
) -> DataFrame:
    """Explode each set into one row per prefix member.

    A member is in the prefix if it and those after it make up at least `overlap_fraction` of the set.
    """
    return (
        sorted_sets.select("*", F.size("members").alias("size"), posexplode("members"))
        .withColumns({"member": col("col"), "remaining": col("size") - col("pos")})
        .filter(col("remaining") >= _min_overlap_size(overlap_fraction, col("size")))
        .drop("pos", "col")
    )


def _min_overlap_size(fraction: Fraction, size: Column) -> Column:
    return ceil(size * fraction.numerator / fraction.denominator)
