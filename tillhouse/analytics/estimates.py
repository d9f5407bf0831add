"""Approximate analytics that use sketches and sampling to reduce compute cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    sort_array,
    zeroifnull,
)

from tillhouse.functions.amounts import line_amount
from tillhouse.functions.dates import YEAR_MONTH, month_key_from_date, year_month
from tillhouse.functions.draws import SEED
from tillhouse.functions.statistics import content_fingerprint
from tillhouse.operators.joins import (
    join_product_types,
    join_products,
    prefilter_lines,
    summarise_orders,
)
from tillhouse.operators.sampling import sampling_hash, stratified_sample
from tillhouse.schemas import Table
from tillhouse.sources.scratch import stage

PRODUCT_REACH = Table(
    "product_reach",
    "product_id STRING, line_count BIGINT, orders BINARY",
    key=("product_id",),
)

# 2^13 registers give a standard error of about 1.2%.
SKETCH_LG_K = 13
PERCENTILES = (25, 50, 75, 90, 99)


def product_reach_sketches(fact: DataFrame) -> DataFrame:
    """Compute each product's line count and a HyperLogLog sketch of its order ids."""
    return fact.groupBy("product_id").agg(
        count("*").alias("line_count"),
        hll_sketch_agg("order_id", SKETCH_LG_K).alias("orders"),
    )


def order_reach(
    sketches: DataFrame, products: DataFrame, product_types: DataFrame
) -> DataFrame:
    """Estimate distinct order counts by product, recipe, category and overall.

    Merges the sketches without rescanning order lines. A product may have multiple sketches, such
    as one per load.
    """
    level_cols = {
        "product": col("product_id"),
        "recipe": col("product_type_id"),
        "category": col("category"),
        "all": lit(None).cast("string"),
    }
    return (
        join_product_types(join_products(sketches, products), product_types)
        .withColumns(level_cols)
        .unpivot(["line_count", "orders"], list(level_cols), "level", "member")
        .groupBy("level", "member")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("order_estimate"),
        )
    )


def order_value_quantiles(
    headers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate monthly order value percentiles, with a relative rank error of about 1/10,000."""
    order_value = F.sum(line_amount()).cast("double").alias("value")
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles]
    )
    return (
        summarise_orders(headers, join_products(lines, products), order_value)
        .dropna(subset=["order_date", "value"])
        .groupBy(*year_month())
        .agg(count("*").alias("order_count"), quantiles.alias("quantiles"))
        .select("*", explode(map_from_arrays(lit(list(percentiles)), "quantiles")))
        .select(
            *YEAR_MONTH,
            col("key").alias("percent"),
            "order_count",
            col("value").alias("order_value"),
        )
    )


def frequent_combinations(
    headers: DataFrame, lines: DataFrame, one_in_n: int = 2000
) -> DataFrame:
    """Find complete product sets that account for at least 1/`one_in_n` of multi-product orders.

    Orders are counted by a fingerprint of their products. Only the frequent fingerprints, at most
    `one_in_n`, are resolved to product lists, each from the lines of one representative order.
    """
    items = lines.select("order_id", "product_id").dropna()
    counts = stage(
        summarise_orders(
            headers, items.distinct(), content_fingerprint("product_id").alias("set")
        )
        .filter(col("line_count") >= 2)
        .groupBy("set")
        .agg(F.min("order_id").alias("order_id"), count("*").alias("orders"))
        .drop("set")
    )
    frequent = counts.filter(
        col("orders") * one_in_n >= counts.agg(F.sum("orders")).scalar()
    )
    combination = array_join(sort_array(collect_set("product_id")), "|")
    return (
        items.join(broadcast(frequent), "order_id")
        .groupBy("order_id", "orders")
        .agg(combination.alias("combination"))
        .groupBy("combination")
        .agg(F.sum("orders").alias("order_estimate"))
    )


def sample_orders_by_month(
    headers: DataFrame, lines: DataFrame, one_in_n: int = 100, seed: int = SEED
) -> DataFrame:
    """Return a deterministic sample of whole orders, stratified by month, with sampling weights.

    Lines whose order hash exceeds the largest sampled hash are filtered at the scan without a join.
    """
    orders = headers.select(
        "order_id", "order_date", month_key_from_date("order_date").alias("month")
    )
    sample = stage(stratified_sample(orders, "month", "order_id", one_in_n, seed))
    order_hash = sampling_hash("order_id", seed)
    units = F.sum("quantity").alias("units")
    candidates = lines.filter(
        order_hash <= lit(sample.agg(F.max(order_hash)).first()[0])
    )
    return summarise_orders(
        sample, prefilter_lines(sample, candidates), units, keep_empty=True
    ).select(
        "order_id",
        *year_month(),
        "weight",
        "line_count",
        zeroifnull("units").alias("units"),
    )
