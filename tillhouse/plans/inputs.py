"""Input tables for the named queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.etl import fact
from tillhouse.etl.summaries import refresh_summaries
from tillhouse.functions.dates import to_month_key
from tillhouse.schemas import SALES_FACT, Table
from tillhouse.sources.deliveries import delivery_table
from tillhouse.sources.folder import read_table
from tillhouse.sources.warehouse import Warehouse

Source = str | Warehouse

# Default month for reporting and rebuild queries.
MONTH, YEAR = 1, 2015


class Inputs:
    """Lazily loaded tables from a folder or a warehouse.

    Joined views are read from the fact table if the source has one. Otherwise, each view joins
    only the tables it needs.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._source = source
        self._warehouse = source if isinstance(source, Warehouse) else None

    def read(self, table: Table) -> DataFrame:
        """Read a full table from the source."""
        if not self._warehouse:
            return read_table(self.spark, self._source, table)
        self._warehouse.require(table)
        return self._warehouse.read(table)

    def delivery(self, table: Table) -> DataFrame:
        """Read the archived CSV lines for a table."""
        return self.read(delivery_table(table))

    def deliveries(self, *tables: Table) -> dict[Table, DataFrame]:
        """Read the archived CSV lines for each of the given tables."""
        return {table: self.delivery(table) for table in tables}

    def stock(self, warehouse: Warehouse | None, *tables: Table) -> Warehouse:
        """Return the target warehouse after loading any missing `tables` into it."""
        warehouse = warehouse or self._warehouse or Warehouse.scratch(self.spark)
        if missing := [table for table in tables if not warehouse.holds(table)]:
            self._store(warehouse, *missing)
        return warehouse

    def stock_to_change(self, warehouse: Warehouse | None, *tables: Table) -> Warehouse:
        """Like `stock`, but ensure all operational tables exist if a fact table needs updating."""
        warehouse = self.stock(warehouse)
        required_tables = (
            schemas.OPERATIONAL_TABLES if warehouse.holds(SALES_FACT) else tables
        )
        return self.stock(warehouse, *required_tables)

    def store_fact(self, warehouse: Warehouse) -> None:
        """Rebuild the fact table and summaries, preferring warehouse tables over source tables."""
        self._store(warehouse, SALES_FACT)
        refresh_summaries(warehouse)

    def _store(self, warehouse: Warehouse, *tables: Table) -> None:
        def read_with_fallback(table: Table) -> DataFrame:
            return warehouse.read(table) if warehouse.holds(table) else self.read(table)

        changes = {table: self.read(table) for table in tables if table != SALES_FACT}
        if SALES_FACT in tables:
            changes[SALES_FACT] = fact.build_clustered_fact(
                *map(read_with_fallback, schemas.OPERATIONAL_TABLES)
            )
        warehouse.replace(
            changes, includes=warehouse.latest_batches(schemas.ORDER_LINES)
        )

    @cached_property
    def headers(self) -> DataFrame:
        return self.read(schemas.ORDER_HEADERS)

    @cached_property
    def lines(self) -> DataFrame:
        return self.read(schemas.ORDER_LINES)

    @cached_property
    def products(self) -> DataFrame:
        return self.read(schemas.PRODUCTS)

    @cached_property
    def product_types(self) -> DataFrame:
        return self.read(schemas.PRODUCT_TYPES)

    @cached_property
    def incoming_lines(self) -> DataFrame:
        return self.read(schemas.INCOMING_LINES)

    @cached_property
    def requests(self) -> DataFrame:
        return self.read(schemas.ORDER_REQUESTS)

    @property
    def tables(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        return self.headers, self.lines, self.products, self.product_types

    @property
    def normalized_headers(self) -> DataFrame:
        return fact.normalize_order_times(self.headers)

    @property
    def sold_lines(self) -> DataFrame:
        return self._stored_fact() or fact.sold_lines(self.headers, self.lines)

    @property
    def priced_lines(self) -> DataFrame:
        return self._stored_fact() or fact.priced_lines(
            self.headers, self.lines, self.products
        )

    @property
    def fact(self) -> DataFrame:
        return self._stored_fact() or fact.sales_fact(*self.tables)

    def priced_lines_of(self, month: int, year: int) -> DataFrame:
        """Return one month's priced lines, minimizing the data scanned from other months."""
        return self._stored_fact([to_month_key(month, year)]) or fact.priced_lines(
            *fact.filter_to_month(self.headers, self.lines, month, year), self.products
        )

    def _stored_fact(self, months: list[int] | None = None) -> DataFrame | None:
        if self._warehouse and self._warehouse.holds(SALES_FACT):
            return self._warehouse.read(SALES_FACT, months)
        return None
