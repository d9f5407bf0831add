"""Recipe recommendations for an order in progress.

A candidate's score is the maximum of its support (overall order probability) and its confidence
given each recipe already in the basket. Because the score is a maximum, the overall top candidates
are among the top of each ranked list, so the result is exact without scoring the whole menu.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    explode_outer,
    flatten,
    lit,
    posexplode,
    rank,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from tillhouse.analytics.baskets import recipe_lines
from tillhouse.functions.conditions import flag
from tillhouse.models.backtest import Backtest, score
from tillhouse.operators.cooccurrence import cooccurrence_counts
from tillhouse.sources.scratch import stage

NUM_SUGGESTIONS = 5

# Smoothing term added to a recipe's basket count to avoid overconfident rules for rare recipes.
PRIOR_BASKETS = 20


def build_ordered_baskets(
    headers: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each order's distinct `recipes`, sorted by the first line on which they appear."""
    sorted_recipes = sort_array(collect_list(struct("first_line", "product_type_id")))
    baskets = (
        recipe_lines(lines, products)
        .groupBy("order_id", "product_type_id")
        .agg(F.min("line_id").alias("first_line"))
        .groupBy("order_id")
        .agg(sorted_recipes["product_type_id"].alias("recipes"))
    )
    return headers.join(baskets, "order_id").select("order_id", "order_date", "recipes")


def recommend_basket_additions(
    baskets: DataFrame, split_date: dt.date, k: int = NUM_SUGGESTIONS
) -> Backtest:
    """Train on baskets before `split_date`; hold out the last recipe of the rest and suggest `k`.

    The baseline suggests the recipes that co-occur most often with the order's first recipe.
    """
    baskets = stage(baskets)
    train_df = baskets.filter(col("order_date") < split_date)
    counts = stage(cooccurrence_counts(train_df, "recipes"))
    recipes = counts.filter(col("item") == col("partner"))
    test_df = baskets.filter(
        (col("order_date") >= split_date) & (size("recipes") >= 2)
    ).select(
        "order_id",
        element_at("recipes", -1).alias("hidden"),
        F.slice("recipes", 1, size("recipes") - 1).alias("visible"),
    )

    item_counts = recipes.select("item", col("together").alias("own"))
    confidence = col("together") / (col("own") + PRIOR_BASKETS)
    support = col("together") / train_df.agg(count("*")).scalar()
    suggestions = stage(
        suggest(
            test_df.withColumn("cues", col("visible")),
            rules=counts.join(item_counts, "item").withColumn("score", confidence),
            defaults=recipes.withColumn("score", support),
            k=k,
        )
    )
    baseline = suggest(
        test_df.withColumn("cues", F.slice("visible", 1, 1)),
        rules=counts.withColumn("score", col("together").cast("double")),
        defaults=recipes.withColumn("score", lit(0.0)),
        k=k,
    ).select("order_id", col("suggestions").alias("baseline"))

    predictions = suggestions.select(
        "order_id", "hidden", posexplode("suggestions")
    ).select(
        "order_id",
        (col("pos") + 1).alias("position"),
        col("hidden").alias("hidden_type_id"),
        col("col").alias("suggested_type_id"),
    )
    hits = (
        flag(array_contains(name, col("hidden")))
        for name in ("suggestions", "baseline")
    )
    return Backtest(
        predictions, score(suggestions.join(baseline, "order_id"), "hit rate", *hits)
    )


def suggest(
    baskets: DataFrame, rules: DataFrame, defaults: DataFrame, k: int
) -> DataFrame:
    """Replace each basket's `visible` and `cues` with up to `k` `suggestions`, best first.

    `rules` score a `partner` for baskets whose `cues` contain `item`; `defaults` score it for any
    basket. Partners are ranked by their highest score, then by ID, excluding those in `visible`.
    Candidate lists are truncated to the largest basket size plus `k`, since no basket needs more.
    """
    max_rank = k + baskets.agg(zeroifnull(F.max(size("visible")))).first()[0]
    sort_order = [desc("score"), "partner"]
    ranked = sort_array(collect_list(struct((-col("score")).alias("cost"), "partner")))
    default_candidates = defaults.orderBy(*sort_order).limit(max_rank).agg(ranked)
    item_candidates = stage(
        rules.withColumn(
            "place", rank().over(Window.partitionBy("item").orderBy(*sort_order))
        )
        .filter(col("place") <= max_rank)
        .groupBy("item")
        .agg(ranked.alias("ranked"))
    )

    def get_top_unseen(entries: Column) -> Column:
        top_entries = F.slice(entries, 1, size("visible") + k)
        unseen = F.filter(
            top_entries, lambda entry: ~array_contains("visible", entry["partner"])
        )
        return F.slice(coalesce(unseen, array()), 1, k)

    group_cols = [name for name in baskets.columns if name not in ("visible", "cues")]
    shortlist = concat(get_top_unseen(col("ranked")), col("general"))
    merged = sort_array(flatten(collect_list("shortlist")))["partner"]
    return (
        baskets.withColumn("general", default_candidates.scalar())
        .withColumn("general", get_top_unseen(col("general")))
        .withColumn("item", explode_outer("cues"))
        .join(item_candidates, "item", "left")
        .withColumn("shortlist", shortlist)
        .groupBy(*group_cols)
        .agg(F.slice(array_distinct(merged), 1, k).alias("suggestions"))
    )
