"""Store price list releases and derive each product's price validity periods (SCD Type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_sub,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
)

from tillhouse.etl.loading import LOAD_REJECTS, describe_rejects
from tillhouse.functions.amounts import line_amount
from tillhouse.functions.conditions import is_distinct_from
from tillhouse.operators.keys import enforce_primary_key
from tillhouse.schemas import PRODUCTS, Table
from tillhouse.sources.deliveries import POSITION_COLUMNS, delivery_table, parse_lines
from tillhouse.sources.scratch import stage
from tillhouse.sources.warehouse import Warehouse

RELEASE_DELIVERY = Table(
    "product_releases_csv",
    f"{delivery_table(PRODUCTS).ddl}, valid_from DATE",
    key=POSITION_COLUMNS,
)
PRICE_RELEASES = Table(
    "price_releases",
    f"valid_from DATE, {PRODUCTS.ddl}",
    key=("valid_from", "product_id"),
)
RELEASE_REJECTS = Table(
    "price_releases_rejects", f"valid_from DATE, {LOAD_REJECTS.ddl}"
)
PRICE_PERIODS = Table(
    "price_periods",
    "product_id STRING, price DECIMAL(12,2), valid_from DATE, valid_to DATE",
    key=("product_id", "valid_from"),
)


def apply_releases(warehouse: Warehouse, delivery: DataFrame) -> None:
    """Store a delivery's releases and recompute the price periods from all stored releases.

    A release is all rows sharing a `valid_from` and replaces any stored release for that date, so
    releases may arrive out of order or more than once. Undated drafts are ignored.
    """
    dated_lines = delivery.filter(isnotnull("valid_from"))
    parsed = parse_lines(dated_lines, PRODUCTS.schema, carry=["valid_from"])
    composite_key = concat(col("valid_from").cast("string"), lit("/"), "product_id")
    entries = stage(parsed.withColumn("entry", composite_key))
    valid, rejected = enforce_primary_key(entries, "entry", POSITION_COLUMNS)
    incoming = {
        RELEASE_REJECTS: describe_rejects(rejected, PRODUCTS),
        PRICE_RELEASES: valid,
    }
    dates = entries.select("valid_from").distinct()
    retained = {
        table: warehouse.read(table).join(dates, "valid_from", "anti")
        for table in incoming
    }
    warehouse.replace(
        {t: retained[t].unionByName(t.conform(df)) for t, df in incoming.items()}
    )
    warehouse.replace({PRICE_PERIODS: price_periods(warehouse.read(PRICE_RELEASES))})


def price_periods(releases: DataFrame) -> DataFrame:
    """Return a validity period for each product's first price and every change, including to null.

    `valid_to` is inclusive, and null for the latest period. Omitting a product from a release does
    not close its period.
    """
    window = Window.partitionBy("product_id").orderBy("valid_from")
    price_struct = struct("price")
    return (
        releases.withColumn(
            "changes", is_distinct_from(price_struct, lag(price_struct).over(window))
        )
        .filter("changes")
        .withColumn("valid_to", date_sub(lead("valid_from").over(window), 1))
        .select(*PRICE_PERIODS.columns)
    )


def price_as_of(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Add `price`, `valid_from`, `valid_to` and `amount` as of each line's `order_date`.

    The range condition only checks the few periods of the line's product. Unmatched lines get nulls.
    """
    order_date = col("order_date")
    in_period = order_date.between(col("valid_from"), coalesce("valid_to", order_date))
    join_condition = (col("product_id") == col("listed_id")) & in_period
    joined = lines.join(
        periods.withColumnRenamed("product_id", "listed_id"), join_condition, "left"
    )
    return joined.drop("listed_id").withColumn("amount", line_amount().cast("double"))
