"""Build the sales fact: order lines with header, product, product type and three derived columns.

`sold_lines` and `priced_lines` return the same rows with fewer columns, for reports that do not
need the remaining joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from tillhouse.etl.summaries import refresh_summaries
from tillhouse.functions.clock import parse_time, working_hours_flag
from tillhouse.functions.dates import season
from tillhouse.functions.text import KEYWORD, keyword_flag
from tillhouse.operators.joins import (
    join_order_lines,
    join_product_types,
    join_products,
)
from tillhouse.operators.keys import filter_by_key_ranges, semi_join_batch
from tillhouse.operators.reports import filter_month
from tillhouse.operators.skew import fits_broadcast, join_parent
from tillhouse.schemas import (
    CATALOG_TABLES,
    OPERATIONAL_TABLES,
    ORDER_LINES,
    ORDER_TABLES,
    SALES_FACT,
)
from tillhouse.sources.scratch import stage
from tillhouse.sources.warehouse import Warehouse, cluster_by_month

ORDER_ATTRIBUTES = ("order_date", "order_time")
PRODUCT_ATTRIBUTES = (
    "product_type_id",
    "size",
    "price",
    "name",
    "category",
    "ingredients",
)
DERIVED_ATTRIBUTES = ("season", "working_hours", "has_keyword")


def normalize_order_times(headers: DataFrame) -> DataFrame:
    """Normalize `order_time` to `HH:mm:ss`. Invalid times become null; no rows are dropped."""
    return headers.withColumn("order_time", parse_time("order_time"))


def filter_valid_time_headers(headers: DataFrame) -> DataFrame:
    """Normalize order times and drop headers with a missing date or an invalid time."""
    return normalize_order_times(headers).dropna(subset=ORDER_ATTRIBUTES)


def sold_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join lines to headers, adding date, normalized time, `season` and `working_hours`."""
    return join_order_lines(_prepare_fact_headers(headers), lines)


def priced_lines(
    headers: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return sold lines with their product type ID, size and price."""
    return join_order_lines(
        _prepare_fact_headers(headers), join_products(lines, products), lines
    )


def sales_fact(
    headers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    product_types: DataFrame,
    keyword: str = KEYWORD,
) -> DataFrame:
    """Return one fact row per sold line, including off-hours lines and unknown products.

    The join order suits reports that select few columns. The catalog is joined first so that its
    filters apply before the shuffle, which then carries a price or a flag instead of a product ID.
    """
    enriched = enrich_lines(lines, products, product_types, keyword)
    return _select_output_columns(
        join_order_lines(_prepare_fact_headers(headers), enriched, lines)
    )


def build_clustered_fact(
    headers: DataFrame, lines: DataFrame, products: DataFrame, product_types: DataFrame
) -> DataFrame:
    """Build the sales fact, clustering it for writing before joining the wide catalog columns.

    Lines are shuffled once: by date if the headers can be broadcast, otherwise by order ID range.
    Each range is written as one file per month that its orders fall in.
    """
    headers = normalize_order_times(headers)
    if fits_broadcast(headers):
        dated_lines = cluster_by_month(
            join_order_lines(headers, lines), SALES_FACT, probe=lines
        )
    elif fits_broadcast(products):
        dated_lines = _join_with_encoded_product_ids(headers, lines, products)
    else:
        dated_lines = join_order_lines(headers, lines)
    return build_fact_rows(dated_lines, products, product_types)


def build_fact_rows(
    dated_lines: DataFrame, products: DataFrame, product_types: DataFrame
) -> DataFrame:
    """Build fact rows from lines that already have an order date and a normalized order time."""
    return _select_output_columns(
        enrich_lines(_with_time_attributes(dated_lines), products, product_types)
    )


def project_fact(joined: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fact's twelve source columns in schema order, followed by `extra_columns`."""
    line_columns = ("line_id", "quantity", "product_id")
    return joined.select(
        "order_id",
        *ORDER_ATTRIBUTES,
        *line_columns,
        *PRODUCT_ATTRIBUTES,
        *extra_columns
    )


def enrich_lines(
    lines: DataFrame,
    products: DataFrame,
    product_types: DataFrame,
    keyword: str = KEYWORD,
) -> DataFrame:
    """Add product and product type columns and a non-null `has_keyword` flag to each line.

    The keyword match is evaluated once per product type rather than once per line.
    """
    flagged_types = product_types.withColumn(
        "has_keyword", keyword_flag("ingredients", keyword)
    )
    joined = join_product_types(join_products(lines, products), flagged_types)
    return joined.withColumn("has_keyword", zeroifnull("has_keyword"))


def filter_to_month(
    headers: DataFrame, lines: DataFrame, month: int, year: int
) -> tuple[DataFrame, DataFrame]:
    """Return a month's headers and the candidate lines within their `order_id` ranges."""
    headers = filter_month(headers, month, year)
    return headers, filter_by_key_ranges(lines, headers, "order_id")


def lookup_attributes(
    new_lines: DataFrame,
    headers: DataFrame,
    products: DataFrame,
    product_types: DataFrame,
) -> DataFrame:
    """Left join order and product attributes to each line, leaving nulls for unmatched keys."""
    batch_headers = normalize_order_times(
        semi_join_batch(headers, new_lines, "order_id")
    )
    dated_lines = join_parent(new_lines, batch_headers, "order_id", "left")
    enriched = join_product_types(join_products(dated_lines, products), product_types)
    return enriched.select(*new_lines.columns, *ORDER_ATTRIBUTES, *PRODUCT_ATTRIBUTES)


def compute_current_fact(warehouse: Warehouse) -> DataFrame:
    """Compute the full sales fact from the current operational tables."""
    warehouse.require(*OPERATIONAL_TABLES)
    headers, lines = map(warehouse.read, ORDER_TABLES)
    dated_lines = join_order_lines(normalize_order_times(headers), lines)
    return build_fact_rows(dated_lines, *map(warehouse.read, CATALOG_TABLES))


def rebuild_fact(warehouse: Warehouse) -> None:
    """Rebuild and overwrite the sales fact table, then refresh its summaries."""
    warehouse.require(*OPERATIONAL_TABLES)
    fact = build_clustered_fact(*map(warehouse.read, OPERATIONAL_TABLES))
    warehouse.replace(
        {SALES_FACT: fact}, includes=warehouse.latest_batches(ORDER_LINES)
    )
    refresh_summaries(warehouse)


def _join_with_encoded_product_ids(
    headers: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Run `join_order_lines`, encoding a small catalog's product IDs as integers for the shuffle."""
    product_ids = products.select("product_id").distinct()
    id_mapping = broadcast(
        stage(product_ids.withColumn("_number", monotonically_increasing_id()))
    )
    unmatched_id = when(isnull("_number"), col("product_id"))
    encoded = lines.join(id_mapping, "product_id", "left").withColumn(
        "product_id", unmatched_id
    )
    return (
        join_order_lines(headers, encoded, lines)
        .join(id_mapping.toDF("_code", "_number"), "_number", "left")
        .withColumn("product_id", coalesce("_code", "product_id"))
        .drop("_code", "_number")
    )


def _select_output_columns(joined: DataFrame) -> DataFrame:
    if "arrival_id" not in joined.columns:
        joined = joined.withColumn("arrival_id", lit(None).cast("bigint"))
    return project_fact(joined, *DERIVED_ATTRIBUTES, "arrival_id")


def _prepare_fact_headers(headers: DataFrame) -> DataFrame:
    return _with_time_attributes(normalize_order_times(headers))


def _with_time_attributes(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "season": season("order_date"),
            "working_hours": working_hours_flag("order_time"),
        }
    )
