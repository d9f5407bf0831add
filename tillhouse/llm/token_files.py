"""Write a corpus as token files in `doc_id` order, and read it back.

Each task encodes one range partition into `token_format` files. File names are unique per task
attempt, and the `manifest` Parquet table, committed by Spark, is the only record of which files are
valid. Orphaned files from a lost executor are therefore never read.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from tillhouse.llm.columns import text_bytes
from tillhouse.llm.encoding import encoder_for, read_vocabulary
from tillhouse.llm.token_format import Document, count_tokens, pack, unpack
from tillhouse.llm.workers import ship_library
from tillhouse.operators.numbering import with_prefix_sums
from tillhouse.sources.scratch import stage

SEQUENCE_LENGTH = 2048
FILE_TOKENS = 2**27

_MANIFEST_SCHEMA = (
    "file_no long, file string, start long, n_tokens long, n_sequences long"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    vocabulary_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and write the ids to a new folder on shared storage.

    A file is closed after the document that brings it to at least `file_tokens` tokens. Null or
    empty text is encoded as just `end_id`. Duplicate rows are all written; null document ids sort
    first, and a hash of the text breaks ties. Empty input produces no token files.

    Returns the manifest. Raises `FileExistsError` if the folder already has one.
    """
    file_system, path = _resolve_filesystem(folder)
    if file_system.get_file_info(f"{path}/manifest").type != FileType.NotFound:
        raise FileExistsError(f"{folder} holds token files already.")
    spark = docs.sparkSession
    ship_library(spark)
    encode = partial(_encode_documents, read_vocabulary(vocabulary_path), end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = encode(batches)
        for part, first_doc in enumerate(documents):
            packed = pack(
                _take_until_token_limit(file_tokens, chain([first_doc], documents)),
                sequence_length,
            )
            yield pa.RecordBatch.from_pylist([_write_file(folder, part, packed)])

    sort_keys = ["doc_id", xxhash64("text")]
    written_files = stage(
        docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition,
            "place array<long>, file string, n_tokens long, n_sequences long",
        )
    )
    sum_cols = {"file_no": lit(1), "start": col("n_tokens")}
    with_prefix_sums(written_files, ["place"], sum_cols).drop("place").write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: `file_no`, `file`, token offset (`start`), `n_tokens` and `n_sequences`."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's `doc_id`, global token offset (`start`), `n_tokens` and `ids`.

    `ids` includes the end-of-document token and is packed as little-endian unsigned 32-bit integers.
    """
    ship_library(spark)
    manifest = read_manifest(spark, folder)
    return (
        manifest.repartitionById(max(manifest.count(), 1), col("file_no").cast("int"))
        .select("file", "start")
        .mapInArrow(
            partial(_read_document_batches, folder),
            "doc_id long, start long, n_tokens long, ids binary",
        )
    )


def _encode_documents(
    vocabulary: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Document]:
    for batch in batches:
        encoder = encoder_for(vocabulary)
        end_token = np.array([end_id], encoder.id_type)
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            yield doc_id, np.concatenate([token_ids, end_token])


def _take_until_token_limit(
    token_budget: int, documents: Iterator[Document]
) -> Iterator[Document]:
    for doc_id, token_ids in documents:
        yield doc_id, token_ids
        token_budget -= len(token_ids)
        if token_budget <= 0:
            return


def _write_file(folder: str, part: int, batches: Iterator[pa.RecordBatch]) -> dict:
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06}-{part:04}-{uuid4().hex[:12]}.arrows"
    entry = {
        "place": [partition_id, part],
        "file": file_name,
        "n_tokens": 0,
        "n_sequences": 0,
    }
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    first_batch = next(batches)
    with (
        file_system.open_output_stream(f"{path}/{file_name}") as sink,
        pa.ipc.new_stream(sink, first_batch.schema) as writer,
    ):
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            entry["n_tokens"] += count_tokens(batch)
            entry["n_sequences"] += len(batch)
    return entry


def _read_document_batches(
    folder: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        start = entry["start"]
        with file_system.open_input_stream(f"{path}/{entry['file']}") as source:
            for documents in unpack(pa.ipc.open_stream(source)):
                doc_ids, token_arrays = zip(*documents)
                lengths = np.array(
                    [len(token_ids) for token_ids in token_arrays], np.int64
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "start": start + np.cumsum(lengths) - lengths,
                        "n_tokens": lengths,
                        "ids": [
                            token_ids.astype("<u4").tobytes()
                            for token_ids in token_arrays
                        ],
                    }
                )
                start += lengths.sum()


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(
        re.sub(r"^s3a:", "s3:", re.sub(r"^file:/+", "/", folder))
    )
