"""Taste segmentation: k-means on each menu category's share of an order's lines.

Clusters are initialised by grouping orders by their main category, and iterations can only improve
on that. Unlike MLlib's k-means, which samples initial centroids per partition, this is
deterministic. Only the centroids, one value per segment and category, are collected to the driver.
"""

import json
import math
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    count,
    element_at,
    from_json,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.functions.amounts import ratio
from tillhouse.operators.joins import join_product_types, join_products
from tillhouse.operators.reports import top_groups
from tillhouse.operators.skew import join_parent
from tillhouse.schemas import Table
from tillhouse.sources.scratch import stage

TASTE_SEGMENTS = Table(
    "taste_segments",
    "segment INT, orders BIGINT, mean_profile MAP<STRING, DOUBLE>",
    key=("segment",),
)

NUM_SEGMENTS = 8

# K-means has converged when no centroid moves by more than this in any category's share.
TOLERANCE = 1e-6

# Maps each category to its mean share in every segment.
Centroids = dict[str, list[float]]


class Segmentation(NamedTuple):
    """Each order's segment, and each segment's size and mean share per category."""

    orders: DataFrame
    segments: DataFrame


def build_order_profiles(
    headers: DataFrame, lines: DataFrame, products: DataFrame, product_types: DataFrame
) -> DataFrame:
    """Count each order's categorised lines, in total (`line_count`) and per category (`parts`)."""
    profiles = (
        join_product_types(join_products(lines, products), product_types)
        .filter(col("category").isNotNull())
        .groupBy("order_id", "category")
        .count()
        .groupBy("order_id")
        .agg(
            F.sum("count").alias("line_count"),
            sort_array(collect_list(struct("category", "count"))).alias("parts"),
        )
    )
    return headers.select("order_id").join(profiles, "order_id")


def segment_orders(profiles: DataFrame, segments: int = NUM_SEGMENTS) -> Segmentation:
    """Cluster order profiles into at most `segments` segments, numbered from 0.

    Orders with identical `parts` are clustered as one weighted point, then joined to its segment.
    """

    def to_share(entry: Column) -> Column:
        share = entry["count"] / col("line_count")
        return struct(entry["category"].alias("category"), share.alias("share"))

    orders = stage(profiles.withColumn("point", xxhash64("parts")))
    points = stage(
        orders.groupBy("point", "line_count", "parts")
        .agg(count("*").alias("orders"))
        .select("point", "orders", transform("parts", to_share).alias("profile"))
    )
    previous = None
    centroids = _compute_centroids(points, _main_category_group(points, segments))
    while previous is None or _max_centroid_shift(previous, centroids) > TOLERANCE:
        previous = centroids
        centroids = _compute_centroids(points, _nearest_centroid(centroids))
    segment = _nearest_centroid(centroids)
    assignments = points.groupBy("point").agg(F.min(segment).alias("segment"))
    return Segmentation(
        join_parent(orders, assignments, "point").select(
            "order_id", "line_count", "segment"
        ),
        _summarise_segments(points, segment),
    )


def _main_category_group(points: DataFrame, segments: int) -> Column:
    """Assign initial clusters: one for each top main category, and one for all others."""
    max_share_pos = array_position("profile.share", array_max("profile.share"))
    main_category = element_at("profile.category", max_share_pos.cast("int"))
    top_categories = top_groups(
        points.withColumn("main", main_category), "main", "orders", segments - 1
    )
    return array_position(
        lit([row.main for row in top_categories.collect()]), main_category
    )


def _summarise_segments(points: DataFrame, segment: Column) -> DataFrame:
    """Compute `orders` and `mean_profile` per segment, using decimal sums for determinism."""
    return (
        points.withColumn("segment", segment)
        .select("segment", "orders", posexplode("profile"))
        .groupBy("segment", "col.category")
        .agg(
            F.sum(when(col("pos") == 0, col("orders"))).alias("orders"),
            F.sum((col("col.share") * col("orders")).cast("decimal(28,12)")).alias(
                "mass"
            ),
        )
        .groupBy("segment")
        .agg(
            F.sum("orders").alias("orders"),
            map_from_entries(collect_list(struct("category", "mass"))).alias("masses"),
        )
        .withColumn(
            "mean_profile", transform_values("masses", lambda _, m: ratio(m, "orders"))
        )
        .drop("masses")
    )


def _compute_centroids(points: DataFrame, segment: Column) -> Centroids:
    means = [
        row.mean_profile
        for row in sorted(_summarise_segments(points, segment).collect())
    ]
    categories = sorted(set().union(*means))
    return {
        category: [mean.get(category, 0.0) for mean in means] for category in categories
    }


def _max_centroid_shift(before: Centroids, after: Centroids) -> float:
    """Return the largest shift, or infinity if a segment emptied, as that renumbers the others."""
    pairs = (
        zip_longest(before[name], after[name], fillvalue=math.inf) for name in after
    )
    return max((abs(old - new) for shares in pairs for old, new in shares), default=0.0)


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the index of the centroid nearest to `profile`.

    The profile's norm is the same for every centroid, so it is omitted from the squared distance.
    """
    coordinates = from_json(lit(json.dumps(centroids)), "MAP<STRING, ARRAY<DOUBLE>>")
    squared_norms = [
        sum(share**2 for share in centroid) for centroid in zip(*centroids.values())
    ]

    def subtract_cross_term(distances: Column, entry: Column) -> Column:
        means = coordinates[entry["category"]]
        return zip_with(
            distances, means, lambda dist, mean: dist - 2 * entry["share"] * mean
        )

    return aggregate(
        "profile",
        lit(squared_norms).cast("array<double>"),
        subtract_cross_term,
        lambda distances: (array_position(distances, array_min(distances)) - 1).cast(
            "int"
        ),
    )
