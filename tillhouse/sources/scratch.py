"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors for the lifetime of the application."""
    return f"{_scoped_scratch_folder.get() or _get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def scratch_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a small file that all executors can access until the application exits."""
    file_system, path = _resolve_hadoop_path(
        spark.sparkContext, f"{_get_scratch_root(spark)}/{name}"
    )
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)
    return path.toString()


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Place scratch paths created in this context in a temporary folder that is deleted on exit."""
    folder = scratch_path(spark, "block")
    token = _scoped_scratch_folder.set(folder)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        file_system, path = _resolve_hadoop_path(spark.sparkContext, folder)
        file_system.delete(path, True)


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike `checkpoint()`, it
    also allows downstream column pruning and gives the planner accurate size statistics, so a
    staged table is broadcast exactly when it is small enough.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    staged_df = spark.read.schema(df.schema).parquet(path)
    _staged_paths[staged_df] = path
    return staged_df


def release(*staged_dfs: DataFrame) -> None:
    """Delete the files backing `stage` results that will not be read again.

    Other DataFrames are ignored, so a loop can safely pass its initial DataFrame too.
    """
    for df in staged_dfs:
        if df in _staged_paths:
            file_system, path = _resolve_hadoop_path(
                df.sparkSession.sparkContext, _staged_paths.pop(df)
            )
            file_system.delete(path, True)


def restage(df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Stage the current iteration's result and release the previous one."""
    staged_df = stage(df)
    release(previous_df)
    return staged_df


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of a folder on any Spark-supported file system."""
    file_system, path = _resolve_hadoop_path(spark.sparkContext, folder)
    return file_system.getContentSummary(path).getLength()


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists, using any Spark-supported file system."""
    file_system, path = _resolve_hadoop_path(spark.sparkContext, location)
    return file_system.exists(path)


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _create_application_folder(
        context, checkpoint_dir or Path(tempfile.gettempdir()).as_uri()
    )


@cache
def _create_application_folder(context: SparkContext, shared_folder: str) -> str:
    """Create an application-specific folder that Hadoop deletes when the application exits."""
    file_system, path = _resolve_hadoop_path(
        context, f"{shared_folder}/tillhouse-{uuid4().hex}"
    )
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return file_system.makeQualified(path).toString()


def _resolve_hadoop_path(context: SparkContext, location: str) -> tuple:
    path = context._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path
