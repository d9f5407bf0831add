"""Token file format: an Arrow IPC stream with one fixed-length training sequence per row.

Documents are packed contiguously and may span sequences, but not files. The columns are:

- `input_ids`: a fixed-size list of unsigned token ids, 16 bits wide if the vocabulary allows.
- `attention_mask`: a fixed-size list of booleans, false for the last sequence's trailing padding.
- `doc_ids`, `doc_offsets`: the ids and start offsets of the documents that begin in the sequence.

Files are uncompressed, so memory mapping gives zero-copy access to any sequence.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

Document = tuple[int | None, np.ndarray]

BATCH_SEQUENCES = 256


class TokenFile:
    """Random access to the sequences of a token file on a local or mounted disk."""

    def __init__(self, path: str):
        self._rows = pa.ipc.open_stream(pa.memory_map(path)).read_all()

    def __len__(self) -> int:
        return len(self._rows)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the memory-mapped file."""
        token_ids, mask = (
            self._rows[name][index].values for name in ("input_ids", "attention_mask")
        )
        return token_ids.to_numpy(zero_copy_only=True), mask


def pack(
    documents: Iterable[Document], sequence_length: int
) -> Iterator[pa.RecordBatch]:
    """Pack documents into one file's record batches. Each document must have at least one token."""
    batch_tokens = BATCH_SEQUENCES * sequence_length
    chunks = []
    doc_ids = []
    starts = []
    n_buffered = 0
    for doc_id, token_ids in documents:
        doc_ids.append(doc_id)
        starts.append(n_buffered)
        while len(token_ids):
            chunk = token_ids[: batch_tokens - n_buffered]
            token_ids = token_ids[batch_tokens - n_buffered :]
            chunks.append(chunk)
            n_buffered += len(chunk)
            if n_buffered == batch_tokens:
                yield _build_batch(
                    np.concatenate(chunks), doc_ids, starts, sequence_length
                )
                chunks = []
                doc_ids = []
                starts = []
                n_buffered = 0
    if n_buffered:
        yield _build_batch(np.concatenate(chunks), doc_ids, starts, sequence_length)


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[list[Document]]:
    """Reassemble one file's documents in order, yielding those completed by each batch."""
    doc_id, chunks = None, []
    for batch in batches:
        token_ids = batch["input_ids"].flatten().to_numpy()[: count_tokens(batch)]
        offsets = batch["doc_offsets"]
        sequence_length = batch["input_ids"].type.list_size
        starts = (
            offsets.value_parent_indices().to_numpy() * sequence_length
            + offsets.flatten().to_numpy()
        )
        continuation, *new_chunks = np.split(token_ids, starts)
        if chunks:
            chunks.append(continuation)
        completed = []
        for next_id, chunk in zip(
            batch["doc_ids"].flatten().to_pylist(), new_chunks, strict=True
        ):
            if chunks:
                completed.append((doc_id, np.concatenate(chunks)))
            doc_id, chunks = next_id, [chunk]
        if completed:
            yield completed
    if chunks:
        yield [(doc_id, np.concatenate(chunks))]


def count_tokens(batch: pa.RecordBatch) -> int:
    """Count the non-padding tokens in a batch."""
    return batch["attention_mask"].flatten().true_count


def _build_batch(
    token_ids: np.ndarray, doc_ids: list, starts: list[int], sequence_length: int
) -> pa.RecordBatch:
    padded = np.pad(token_ids, (0, -len(token_ids) % sequence_length))
    mask = np.arange(len(padded)) < len(token_ids)
    doc_starts = np.array(starts, np.int32)
    list_offsets = np.searchsorted(
        doc_starts, np.arange(0, len(padded) + 1, sequence_length)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, sequence_length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, sequence_length),
            "doc_ids": pa.ListArray.from_arrays(
                list_offsets, pa.array(doc_ids, pa.int64())
            ),
            "doc_offsets": pa.ListArray.from_arrays(
                list_offsets, doc_starts % sequence_length
            ),
        }
    )
