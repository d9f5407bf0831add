"""Utilities for the steps that run Python on the executors."""

import io
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillhouse.sources.scratch import scratch_file

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on current and future executors, once per application."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for path in package_dir.rglob("*.py"):
            zip_file.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    archive_name = f"{package_dir.name}-{uuid4().hex}.zip"
    spark.sparkContext.addPyFile(scratch_file(spark, archive_name, archive.getvalue()))
    _shipped_contexts.add(spark.sparkContext)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a non-null `key` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = pc.index(combined[key], combined[key][-1]).as_py()
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending
