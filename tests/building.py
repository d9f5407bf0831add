"""Helpers for building DataFrames and Parquet input directories from Python rows."""

from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.etl.price_history import RELEASE_DELIVERY
from tillhouse.schemas import INCOMING_LINES, OPERATIONAL_TABLES, ORDER_REQUESTS, Table
from tillhouse.sources.deliveries import delivery_table

INPUT_TABLES = (
    *OPERATIONAL_TABLES,
    INCOMING_LINES,
    ORDER_REQUESTS,
    RELEASE_DELIVERY,
    *map(delivery_table, OPERATIONAL_TABLES),
)


def create_dataframe(
    spark: SparkSession, table_or_ddl: Table | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame using the schema from a `Table` or a DDL string."""
    schema = (
        table_or_ddl.schema
        if isinstance(table_or_ddl, Table)
        else StructType.fromDDL(table_or_ddl)
    )
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_input_tables(
    folder: Path, rows_by_table: Mapping[Table, Iterable[tuple]]
) -> str:
    """Write all input tables to `folder` as Parquet. Tables not in `rows_by_table` are empty."""
    for table in INPUT_TABLES:
        arrow_table = _to_arrow_table(table.schema, rows_by_table.get(table, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def build_delivery_rows(
    lines_by_file: Mapping[str, Iterable[str | bytes]],
) -> list[tuple]:
    """Build a (file name, line number, line) delivery row for each line of each file."""
    return [
        (file_name, line_number, line)
        for file_name, lines in lines_by_file.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def _to_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
