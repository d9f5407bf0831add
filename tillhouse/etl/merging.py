"""Merge deliveries into existing tables.

Orders are historical records, so they are insert-only and existing rows take precedence. The
catalog is master data, so it is upserted and incoming rows take precedence.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tillhouse.etl.fact import normalize_order_times
from tillhouse.etl.loading import Deliveries, get_rejects_table, validate_deliveries
from tillhouse.functions.conditions import differs_from_struct
from tillhouse.intake.records import conflicts_of, require_batches_complete
from tillhouse.operators.joins import join_product_types
from tillhouse.operators.keys import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    join_batch,
    semi_join_batch,
    upsert,
)
from tillhouse.operators.skew import join_parent
from tillhouse.schemas import ORDER_HEADERS, ORDER_LINES, PRODUCT_TYPES, PRODUCTS, Table
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import stage
from tillhouse.sources.warehouse import Warehouse

STORED, ABSENT = "stored", "absent"
SKIPPED_SAME = "skipped_same"
SKIPPED_CONFLICT = "skipped_conflict"


def merge_order_exports(
    warehouse: Warehouse, exports: Deliveries
) -> dict[Table, DataFrame]:
    """Insert exported rows with new keys and quarantine rows that conflict with existing ones.

    Returns each table's valid rows with their `outcome`. The merge is idempotent: on a rerun with
    the same files, every key and conflict is already stored.
    """
    require_batches_complete(warehouse)
    validated = validate_deliveries(exports)
    outcomes = run_concurrently(
        lambda table, incoming: stage(
            _compare_export(table, stage(incoming), warehouse.read(table))
        ),
        {table: export.loaded for table, export in validated.items()},
    )
    inserts = {}
    for table, compared in outcomes.items():
        conflicts_table = conflicts_of(table)
        conflicts = conflicts_table.conform(
            compared.filter(col("outcome") == SKIPPED_CONFLICT)
        )
        inserts[conflicts_table] = conflicts.subtract(warehouse.read(conflicts_table))
        inserts[table] = compared.filter(col("outcome") == INSERTED)
    warehouse.replace(
        {
            get_rejects_table(table): export.rejects
            for table, export in validated.items()
        }
    )
    warehouse.append(inserts)
    return outcomes


def merged_line_report(warehouse: Warehouse, line_outcomes: DataFrame) -> DataFrame:
    """Return every stored line with its merge outcome and current header details."""
    headers = (
        warehouse.read(ORDER_HEADERS)
        .drop("order_time")
        .withColumn("has_header", lit(True))
    )
    lines = warehouse.read(ORDER_LINES)
    merged = join_batch(lines, line_outcomes.select("line_id", "outcome"), "line_id")
    return (
        join_parent(merged, headers, "order_id", "left", probe=lines, in_ranges=True)
        .fillna({"outcome": STORED, "has_header": False})
        .select(*ORDER_LINES.columns, "outcome", "has_header", "order_date")
    )


def upsert_catalog(warehouse: Warehouse, release: Deliveries) -> DataFrame:
    """Upsert a release of products, product types or both. No rows are deleted.

    Returns every product after the upsert with its product type, `old_price` and `outcome`.
    """
    old_products = warehouse.read(PRODUCTS)
    incoming, changes = {}, {}
    for table, validated in validate_deliveries(release).items():
        incoming[table] = table.conform(validated.loaded)
        changes[get_rejects_table(table)] = validated.rejects
        changes[table] = upsert(warehouse.read(table), incoming[table], table.key)
    warehouse.replace(changes)

    incoming_ids = incoming.get(PRODUCTS, old_products.limit(0)).select(
        "product_id", lit(1).alias("listed")
    )
    outcome = (
        when(col("stored").isNull(), INSERTED)
        .when(col("listed").isNull(), ABSENT)
        .when(differs_from_struct("stored", PRODUCTS.values), UPDATED)
        .otherwise(UNCHANGED)
    )
    return (
        join_product_types(warehouse.read(PRODUCTS), warehouse.read(PRODUCT_TYPES))
        .join(_pack_stored_values(PRODUCTS, old_products), "product_id", "left")
        .join(incoming_ids, "product_id", "left")
        .select(
            *PRODUCTS.columns,
            *PRODUCT_TYPES.values,
            col("stored.price").alias("old_price"),
            outcome.alias("outcome"),
        )
    )


def _compare_export(
    table: Table, incoming: DataFrame, existing: DataFrame
) -> DataFrame:
    (key,) = table.key
    existing = semi_join_batch(existing, incoming, key)
    if table == ORDER_HEADERS:
        existing = normalize_order_times(existing)
    outcome = (
        when(col("stored").isNull(), INSERTED)
        .when(differs_from_struct("stored", table.values), SKIPPED_CONFLICT)
        .otherwise(SKIPPED_SAME)
    )
    joined = incoming.join(_pack_stored_values(table, existing), key, "left")
    return joined.select(*incoming.columns, outcome.alias("outcome"))


def _pack_stored_values(table: Table, df: DataFrame) -> DataFrame:
    return df.select(*table.key, struct(*table.values).alias("stored"))
