"""Streaming readers for landing folders and exactly-once micro-batch writes to the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.schemas import Table
from tillhouse.sources.deliveries import add_file_metadata
from tillhouse.sources.scratch import short_lived_scratch
from tillhouse.sources.warehouse import Batch


class ReplayCheckpoint(str):
    """A temporary checkpoint path for a replay, whose `content` serves as the stream id."""

    content: str

    def __new__(cls, folder: str, content: str):
        checkpoint = super().__new__(cls, folder)
        checkpoint.content = content
        return checkpoint


def read_parquet_stream(
    spark: SparkSession, table: Table, folder: str, **options
) -> DataFrame:
    """Stream Parquet files from a landing folder using the table's declared schema."""
    return spark.readStream.schema(table.ddl).options(**options).parquet(folder)


def read_export_stream(
    spark: SparkSession, folder: str, in_pieces: bool = False, **options
) -> DataFrame:
    """Stream the raw text lines of CSV files from a landing folder.

    With `in_pieces`, each file is a `file_name=<name>` subfolder of parts that arrive together.
    """
    schema = "value STRING, file_name STRING" if in_pieces else "value STRING"
    reader = spark.readStream.schema(schema).options(**options)
    return add_file_metadata(reader.text(folder, lineSep="\n"))


def for_each_batch(
    stream: DataFrame,
    feed: str,
    checkpoint: str,
    process_batch: Callable[[DataFrame, Batch], object],
) -> DataStreamWriter:
    """Return a writer that calls `process_batch` with each micro-batch and its `Batch` identifier.

    On restart, Spark retries the unfinished micro-batch with the same batch id, and the warehouse
    skips the tables that already committed it. The feed name is therefore bound to the checkpoint:
    a new checkpoint needs a new feed name, and reusing an old one raises `BatchConflictError`.
    """
    spark_context = stream.sparkSession.sparkContext
    replay_id = checkpoint.content if isinstance(checkpoint, ReplayCheckpoint) else None

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = replay_id or spark_context.getLocalProperty("sql.streaming.queryId")
        with short_lived_scratch(stream.sparkSession):
            process_batch(batch_df, Batch(feed, batch_id, stream_id))

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_with_cleanup
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a stream until it has processed all available data, then stop it."""
    writer.trigger(availableNow=True).start().awaitTermination()
