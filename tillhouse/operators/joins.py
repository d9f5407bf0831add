"""Joins across the snowflake schema: headers - lines - products - product types.

The catalogue joins use no hints. Spark broadcasts a side only if its measured size is below
`spark.sql.autoBroadcastJoinThreshold`, and otherwise shuffles and handles skew adaptively.
Headers scale with the lines, so very large orders are either joined separately or pre-aggregated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode, zeroifnull

from tillhouse.functions.text import ingredient_list
from tillhouse.operators.skew import fits_broadcast, join_parent


def join_order_lines(
    headers: DataFrame, lines: DataFrame, base_lines: DataFrame | None = None
) -> DataFrame:
    """Inner join lines to their headers, dropping orphan lines and orders without lines.

    If `lines` is already joined to other tables, pass `base_lines` so that hot key detection can
    skip those joins.
    """
    joined = join_parent(lines, headers, "order_id", probe=base_lines, in_ranges=True)
    return joined.select(
        *headers.columns, *(name for name in lines.columns if name != "order_id")
    )


def join_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Left join product columns onto lines; they are null for an unknown product."""
    return lines.join(products, "product_id", "left")


def join_product_types(rows: DataFrame, product_types: DataFrame) -> DataFrame:
    """Left join product type columns onto rows; they are null for an unknown product type."""
    return rows.join(product_types, "product_type_id", "left")


def join_ingredients(rows: DataFrame, product_types: DataFrame) -> DataFrame:
    """Repeat each row per `ingredient` of its product type, dropping rows with no ingredients."""
    ingredient = explode(ingredient_list("ingredients")).alias("ingredient")
    return rows.join(
        product_types.select("product_type_id", ingredient), "product_type_id"
    )


def prefilter_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Semi join lines to the staged orders if their ids can be broadcast; else return all lines.

    Follow this with `summarise_orders`, which shuffles less than joining the lines directly.
    """
    order_ids = orders.select("order_id")
    return (
        lines.join(order_ids, "order_id", "semi")
        if fits_broadcast(order_ids)
        else lines
    )


def summarise_orders(
    headers: DataFrame, lines: DataFrame, *aggregates: Column, keep_empty: bool = False
) -> DataFrame:
    """Return one row per header with `line_count` and the given aggregates over its lines.

    Lines are aggregated before the join, so even a very large order contributes a single row, and
    the join reuses the aggregation's shuffle.
    """
    per_order = lines.groupBy("order_id").agg(
        count("*").alias("line_count"), *aggregates
    )
    orders = headers.join(per_order, "order_id", "left" if keep_empty else "inner")
    return orders.withColumn("line_count", zeroifnull("line_count"))
