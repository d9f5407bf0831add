"""Order-level data marts.

Lines are pre-aggregated within each order before the join to the headers, so even a very large
catering order contributes only a few rows to the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    count,
    count_if,
    grouping,
    grouping_id,
    max_by,
    row_number,
    struct,
    when,
)

from tillhouse.etl.fact import enrich_lines
from tillhouse.functions.amounts import line_amount
from tillhouse.functions.dates import season
from tillhouse.operators.reports import money_as_double
from tillhouse.schemas import Table

ORDER_TOTALS = Table(
    "order_totals",
    "order_id BIGINT, order_date DATE, line_count BIGINT, distinct_products BIGINT, units BIGINT, "
    "order_value DOUBLE, has_keyword INT, main_product_id STRING",
    key=("order_id",),
)

_CUBE_MEASURES = ("line_count", "units", "sales_value")


def order_totals(
    headers: DataFrame, lines: DataFrame, products: DataFrame, product_types: DataFrame
) -> DataFrame:
    """Return each order's size, value, keyword flag and the product on its highest-value line."""
    # The highest amount ranks first. Inverting the line id breaks ties in favour of the lowest id.
    rank_key = when(
        line_amount().isNotNull(), struct(line_amount(), bitwise_not("line_id"))
    )
    per_order = (
        enrich_lines(lines, products, product_types)
        .groupBy("order_id", "product_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum(line_amount()).alias("value"),
            F.max("has_keyword").alias("has_keyword"),
            F.max(rank_key).alias("merit"),
        )
        .groupBy("order_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            count("product_id").alias("distinct_products"),
            F.sum("units").alias("units"),
            F.sum("value").alias("order_value"),
            F.max("has_keyword").alias("has_keyword"),
            max_by("product_id", "merit").alias("main_product_id"),
        )
    )
    orders = ORDER_TOTALS.conform(headers.join(per_order, "order_id", "left"))
    return orders.fillna(0, ["line_count", "distinct_products", "has_keyword"])


def sales_cube(
    headers: DataFrame, lines: DataFrame, products: DataFrame, product_types: DataFrame
) -> DataFrame:
    """Aggregate sales by category, size and season, with all subtotals and exact order counts.

    `grouping_level` is a bitmask of the rolled-up dimensions (category 4, size 2, season 1), which
    distinguishes a subtotal from a null dimension value.

    A cube with a distinct count would shuffle every line eight times. Instead, one row per order
    is flagged for each subtotal. The flags are additive, including across seasons because each
    order has only one, so the cube runs on a small table pre-aggregated to its finest grain.
    """

    def is_first_in_group(*group_cols: str) -> Column:
        sort_cols = [name for name in ("category", "size") if name not in group_cols]
        return (
            row_number().over(
                Window.partitionBy("order_id", *group_cols).orderBy(*sort_cols)
            )
            == 1
        )

    order_subtotals = (
        enrich_lines(lines, products, product_types)
        .groupBy("order_id", "category", "size")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum(line_amount()).alias("sales_value"),
        )
        .withColumn("first_in_order", is_first_in_group())
        .withColumn("first_in_category", is_first_in_group("category"))
        .withColumn("first_in_size", is_first_in_group("size"))
    )
    totals = {name: F.sum(name).alias(name) for name in _CUBE_MEASURES}
    base_aggregates = (
        headers.join(order_subtotals, "order_id")
        .groupBy("category", "size", season("order_date").alias("season"))
        .agg(
            *totals.values(),
            count("*").alias("by_both"),
            count_if("first_in_category").alias("by_category"),
            count_if("first_in_size").alias("by_size"),
            count_if("first_in_order").alias("by_neither"),
        )
    )
    has_category = grouping("category") == 0
    has_size = grouping("size") == 0
    order_count = (
        when(has_category & has_size, F.sum("by_both"))
        .when(has_category, F.sum("by_category"))
        .when(has_size, F.sum("by_size"))
        .otherwise(F.sum("by_neither"))
    )
    cube = base_aggregates.cube("category", "size", "season").agg(
        totals["line_count"],
        order_count.alias("order_count"),
        totals["units"],
        totals["sales_value"],
        grouping_id().cast("int").alias("grouping_level"),
    )
    return money_as_double(cube.select("grouping_level", *cube.columns[:-1]))
