"""The data mart: four views that answer four business questions.

1. Do customers prefer recipes without the keyword ingredient?
2. Are lunch and dinner the busiest times?
3. Is demand for the best sellers seasonal?
4. Do cheaper menu items sell more?

The views are written in SQL because the catalog stores view definitions as text. The functions
here use the same SQL templates, which keeps each published view consistent with its function.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, min_by, struct

from tillhouse.analytics.pricing import price_quantity_correlation
from tillhouse.etl.fact import normalize_order_times
from tillhouse.functions.amounts import SHARE_PLACES
from tillhouse.functions.clock import DINNER, DINNER_HOURS, LUNCH, LUNCH_HOURS, OTHER
from tillhouse.operators.joins import summarise_orders
from tillhouse.operators.reports import BEST_SELLERS, filter_flag
from tillhouse.schemas import SALES_FACT
from tillhouse.sources.warehouse import Warehouse

_KEYWORD_SHARE_SQL = f"""
    WITH monthly_units AS (
        SELECT year(order_date) AS order_year, month(order_date) AS order_month,
               CAST(sum(quantity) AS DECIMAL(19, 0)) AS units,
               CAST(sum(quantity * has_keyword) AS DECIMAL(19, 0)) AS flagged
        FROM {{fact}}
        GROUP BY ALL
    )
    SELECT order_year, order_month,
           double(round(try_divide(100 * flagged, units), {SHARE_PLACES})) AS pct_with,
           double(round(try_divide(100 * (units - flagged), units), {SHARE_PLACES})) AS pct_without
    FROM monthly_units
    ORDER BY order_year NULLS FIRST, order_month NULLS FIRST
"""

_BUSIEST_TIMES_SQL = f"""
    WITH slots AS (
        SELECT dayofweek(order_date) AS day_of_week, int(left(order_time, 2)) AS order_hour,
               {{lines}} AS order_count, {{orders}} AS distinct_orders
        FROM {{rows}}
        GROUP BY ALL
    )
    SELECT day_of_week, order_hour,
           CASE WHEN order_hour BETWEEN {LUNCH_HOURS[0]} AND {LUNCH_HOURS[1]} THEN '{LUNCH}'
                WHEN order_hour BETWEEN {DINNER_HOURS[0]} AND {DINNER_HOURS[1]} THEN '{DINNER}'
                ELSE '{OTHER}' END AS time_period,
           order_count, distinct_orders
    FROM slots
    ORDER BY day_of_week NULLS FIRST, order_hour NULLS FIRST
"""

# Collect each product's seasonal totals before ranking so the fact table is scanned only once.
_RANKED_SEASONS_SQL = """
    WITH by_season AS (
        SELECT name, season, sum(quantity) AS total_quantity_sold FROM {fact} GROUP BY ALL
    ), by_name AS (
        SELECT name, sum(total_quantity_sold) AS units,
               collect_list(struct(season, total_quantity_sold)) AS seasons
        FROM by_season
        GROUP BY name
    ), leaders AS (
        SELECT struct(units IS NULL, -units, name IS NULL, name) AS standing, *
        FROM by_name
        ORDER BY standing
        LIMIT {k}
    ), ranked AS (
        SELECT posexplode(sort_array(collect_list(struct(*)))) AS (ahead, leader) FROM leaders
    )
    SELECT ahead + 1 AS sales_rank, leader.name AS product_name, leader.units,
           inline(leader.seasons)
    FROM ranked
    WHERE leader.name IS NOT NULL
"""

_SEASONAL_TOP_PRODUCTS_SQL = f"""
    SELECT product_name, season, total_quantity_sold
    FROM ({_RANKED_SEASONS_SQL})
    ORDER BY product_name, season
"""

# Divide in whole cents so equal means produce identical doubles, regardless of line count.
_PRICE_QUANTITY_SQL = """
    SELECT name AS product_name,
           try_divide(double(100 * sum(price)), 100 * count(price)) AS average_price,
           sum(quantity) AS total_quantity_ordered
    FROM {fact}
    GROUP BY name
"""

VIEWS = {
    "keyword_share_by_month": _KEYWORD_SHARE_SQL,
    "busiest_times": _BUSIEST_TIMES_SQL.format(
        rows="{fact}", lines="count(*)", orders="count(DISTINCT order_id)"
    ),
    "seasonal_top_products": _SEASONAL_TOP_PRODUCTS_SQL,
    "price_quantity": _PRICE_QUANTITY_SQL,
}


def publish_marts(warehouse: Warehouse) -> None:
    """Create the four views over the fact table. They always reflect its current contents."""
    fact_table = warehouse.qualified(SALES_FACT.name)
    for name, query in VIEWS.items():
        warehouse.publish_view(name, query.format(fact=fact_table, k=BEST_SELLERS))


def count_keyword_types(fact: DataFrame) -> DataFrame:
    """Return one row with the number of distinct recipes sold that contain the keyword."""
    keyword_lines = filter_flag(fact, "has_keyword")
    return keyword_lines.agg(
        count_distinct("product_type_id").alias("types_with_keyword")
    )


def keyword_share_by_month(fact: DataFrame) -> DataFrame:
    """Return each month's percentage of units with and without the keyword, or null if no units."""
    return fact.sparkSession.sql(_KEYWORD_SHARE_SQL, fact=fact)


def busiest_times(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Count order lines (`order_count`) and distinct orders by weekday, hour and meal period."""
    orders = summarise_orders(normalize_order_times(headers), lines)
    query = _BUSIEST_TIMES_SQL.format(
        rows="{orders}", lines="sum(line_count)", orders="count(*)"
    )
    return orders.sparkSession.sql(query, orders=orders)


def ranked_seasons(fact: DataFrame, k: int = BEST_SELLERS) -> DataFrame:
    """Return the top `k` product names with `sales_rank` and total `units`, one row per season.

    Ties are broken by name. Lines with a null name form one group, which can occupy a rank but is
    excluded from the output. Quantities in `fact` may be pre-aggregated.
    """
    return fact.sparkSession.sql(_RANKED_SEASONS_SQL, fact=fact, k=k)


def seasonal_top_products(fact: DataFrame, k: int = BEST_SELLERS) -> DataFrame:
    """Return units sold per season, across all years, for the top `k` product names overall."""
    return fact.sparkSession.sql(_SEASONAL_TOP_PRODUCTS_SQL, fact=fact, k=k)


def best_seller_peak_seasons(fact: DataFrame, k: int = BEST_SELLERS) -> DataFrame:
    """Return the peak season for each of the `k` best sellers, breaking ties alphabetically."""
    units_sold = col("total_quantity_sold")
    sort_key = struct(units_sold.isNull(), -units_sold, "season")
    return (
        ranked_seasons(fact, k)
        .groupBy("sales_rank", "product_name", "units")
        .agg(
            min_by("season", sort_key).alias("peak_season"),
            F.max(units_sold).alias("peak_units"),
        )
        .orderBy("sales_rank")
    )


def price_quantity(fact: DataFrame) -> DataFrame:
    """Return the mean line price (not weighted by quantity) and total units per product name."""
    return fact.sparkSession.sql(_PRICE_QUANTITY_SQL, fact=fact)


def hypothesis_report(warehouse: Warehouse) -> DataFrame:
    """Return one row of metrics for the four questions, from the published views and fact table."""
    monthly_shares = warehouse.read_view("keyword_share_by_month").dropna(
        subset="order_month"
    )
    peak_hour = (
        warehouse.read_view("busiest_times")
        .dropna(subset="order_hour")
        .groupBy("order_hour", "time_period")
        .agg(F.sum("order_count").alias("lines"))
        .orderBy(desc("lines"), "order_hour")
    )
    peak_season = (
        warehouse.read_view("seasonal_top_products")
        .dropna(subset="total_quantity_sold")
        .orderBy(desc("total_quantity_sold"), "product_name", "season")
    )
    correlation = price_quantity_correlation(warehouse.read_view("price_quantity"))
    metrics = {
        "max_pct_with": monthly_shares.agg(F.max("pct_with")),
        "hour": peak_hour.limit(1).select(struct("order_hour", "time_period")),
        "top": peak_season.limit(1).select(struct("product_name", "season")),
        "correlation_coefficient": correlation.select("correlation_coefficient"),
    }
    return (
        count_keyword_types(warehouse.read(SALES_FACT))
        .withColumns({name: df.scalar() for name, df in metrics.items()})
        .select(
            "types_with_keyword",
            "max_pct_with",
            col("hour.order_hour").alias("busiest_hour"),
            col("hour.time_period").alias("busiest_period"),
            col("top.product_name").alias("top_product_name"),
            col("top.season").alias("top_season"),
            "correlation_coefficient",
        )
    )
