"""Market basket analysis of recipes ordered together, with no limit on basket size."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_set, count, size

from tillhouse.operators.cooccurrence import cooccurrence_counts, pair_counts
from tillhouse.operators.graphs import page_rank
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.sources.scratch import stage


def recipe_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add `product_type_id` to each line, dropping lines whose product has no recipe."""
    return lines.join(
        products.select("product_id", "product_type_id").dropna(), "product_id"
    )


def recipe_baskets(
    headers: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Collect each order's distinct `recipes`. The array is bounded by the catalog size."""
    recipes = collect_set("product_type_id").alias("recipes")
    baskets = recipe_lines(lines, products).groupBy("order_id").agg(recipes)
    return headers.join(baskets, "order_id").select("order_id", "order_date", "recipes")


def recipe_pair_affinity(baskets: DataFrame, min_orders: int = 5) -> DataFrame:
    """Compute confidence and lift for recipe pairs found in at least `min_orders` baskets."""
    baskets = stage(baskets.select("recipes"))
    counts = stage(
        pair_counts(baskets, "recipes")
        .toDF("type_a", "type_b", "pair_orders")
        .filter(col("pair_orders") >= min_orders)
    )
    item_counts = counts.filter(col("type_a") == col("type_b")).drop("type_b")
    basket_count = baskets.agg(count("*")).scalar()
    return (
        counts.filter(col("type_a") < col("type_b"))
        .join(item_counts.toDF("type_a", "orders_a"), "type_a")
        .join(item_counts.toDF("type_b", "orders_b"), "type_b")
        .select("type_a", "type_b", "pair_orders", "orders_a", "orders_b")
        .withColumn("confidence", col("pair_orders") / col("orders_a"))
        .withColumn("lift", col("confidence") * basket_count / col("orders_b"))
    )


def frequent_recipe_sets(
    baskets: DataFrame, min_orders: int = 10, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find frequent recipe itemsets of any size that meet both `min_orders` and `min_support`."""
    baskets = stage(baskets.select("recipes"))
    basket_count = baskets.count()
    min_count = max(min_orders, math.ceil(basket_count * min_support))
    return frequent_itemsets(baskets, "recipes", min_count).select(
        array_join("items", "|").alias("recipe_set"),
        size("items").alias("set_size"),
        col("count").alias("order_count"),
        (col("count") / basket_count).alias("support"),
    )


def recipe_centrality(baskets: DataFrame) -> DataFrame:
    """Compute each recipe's PageRank, with edges weighted by basket co-occurrence count."""
    edges = cooccurrence_counts(baskets, "recipes").toDF("source", "target", "weight")
    ranks = page_rank(edges.filter(col("source") != col("target")))
    return ranks.toDF("product_type_id", "partners", "centrality")
