"""Schema definitions for the operational tables, the feeds and the sales fact table.

Job-specific tables, such as quarantine or summary tables, are defined alongside their job.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table's name, columns (as DDL) and key.

    `month_of` is the date or timestamp column used to partition the table by calendar month, so
    that individual months can be read and overwritten. `sorted_by` is the column each file is
    sorted by, so that lookups on it skip most Parquet pages.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    month_of: str | None = None
    sorted_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def values(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.columns if name not in self.key]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast this table's columns by name, in schema order; fail if any is missing."""
        return df.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )


PRODUCT_TYPES = Table(
    "product_types",
    "product_type_id STRING, name STRING, category STRING, ingredients STRING",
    key=("product_type_id",),
)
PRODUCTS = Table(
    "products",
    "product_id STRING, product_type_id STRING, size STRING, price DECIMAL(12,2)",
    key=("product_id",),
)
ORDER_HEADERS = Table(
    "order_headers",
    "order_id BIGINT, order_date DATE, order_time STRING",
    key=("order_id",),
    sorted_by="order_id",
)
ORDER_LINES = Table(
    "order_lines",
    "line_id BIGINT, order_id BIGINT, product_id STRING, quantity INT",
    key=("line_id",),
    sorted_by="line_id",
)
CATALOG_TABLES = (PRODUCTS, PRODUCT_TYPES)
ORDER_TABLES = (ORDER_HEADERS, ORDER_LINES)
OPERATIONAL_TABLES = (*ORDER_TABLES, *CATALOG_TABLES)

INCOMING_LINES = Table(
    "incoming_lines",
    f"arrival_id BIGINT, {ORDER_LINES.ddl}, entered_at TIMESTAMP_NTZ",
    key=("arrival_id",),
)
ORDER_REQUESTS = Table(
    "order_requests",
    "request_id BIGINT, product_id STRING, quantity INT, requested_at TIMESTAMP_NTZ",
    key=("request_id",),
)

# `arrival_id` traces a row to the feed line that added it and is null for all other rows.
SALES_FACT = Table(
    "sales_fact",
    "order_id BIGINT, order_date DATE, order_time STRING, line_id BIGINT, quantity INT, "
    "product_id STRING, product_type_id STRING, size STRING, price DECIMAL(12,2), name STRING, "
    "category STRING, ingredients STRING, season STRING, working_hours INT, has_keyword INT, "
    "arrival_id BIGINT",
    key=("line_id",),
    month_of="order_date",
)
