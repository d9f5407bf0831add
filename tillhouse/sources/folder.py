"""Read input tables from a folder containing one Parquet file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import Table


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read `<folder>/<table>.parquet` with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(table.ddl).parquet(f"{folder}/{table.name}.parquet")
