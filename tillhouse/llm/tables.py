"""Schemas and readers for the Parquet tables in a corpus folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.scratch import path_exists

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def has_corpus_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether `<folder>/<name>.parquet` exists."""
    return path_exists(spark, f"{folder}/{name}.parquet")


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, inferring the schema if undeclared (e.g. `benchmark`)."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{folder}/{name}.parquet")
