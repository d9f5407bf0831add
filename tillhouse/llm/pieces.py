"""Split texts into overlapping pieces so that identical windows get the same piece key.

A window's anchor is its minimizer (Roberts et al., 2004): the lowest-ranked substring of a fixed,
shorter length. It depends only on the window's bytes. A piece is a run of consecutive windows with
the same anchor, keyed by the anchor's hash. Every window belongs to exactly one piece.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Bytes are ranked and hashed eight at a time.
MIN_ANCHOR = 8

_CHUNK_BYTES = 2**17
_POSITION_MASK = np.uint64(2**32 - 1)
# Odd bit-mixing multipliers from SplitMix64.
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def split_into_pieces(
    texts: DataFrame, window: int, anchor: int, with_bytes: bool = True
) -> DataFrame:
    """Return each piece's `doc_id`, `digest`, `start`, `n_windows`, `key`, `n_anchors` and `bytes`.

    `texts` must have `doc_id`, `digest`, `bytes`, `start` (the offset of `bytes` in the document)
    and `ranges` (the `first` and `stop` offsets of the windows to include, relative to `start`).
    A piece has at most `window` windows, so any two of them overlap.
    """
    schema = (
        "doc_id long, digest long, start long, n_windows long, key long, n_anchors long"
    )
    return texts.select("doc_id", "digest", "start", "bytes", "ranges").mapInArrow(
        partial(_split_batches, window, anchor, with_bytes),
        schema + ", bytes binary" * with_bytes,
    )


def window_hashes(data: bytes, window: int) -> np.ndarray:
    """Hash each sliding window of `data` by repeatedly doubling the hashed span."""
    hashes = _uint64_at_offsets(data)
    span = MIN_ANCHOR
    while span < window:
        step = min(span, window - span)
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
        span = span + step
    return hashes


def _split_batches(
    window: int, anchor: int, with_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in _iter_chunks(batch, window):
            row_indices, doc_offsets, segments = zip(*chunk)
            data, bounds = b"".join(segments), np.cumsum([0, *map(len, segments)])
            segment_ids, starts, stops, keys, n_anchors = _find_piece_boundaries(
                data, bounds, window, anchor
            )
            piece_rows = np.array(row_indices)[segment_ids]
            pieces = {
                "doc_id": batch["doc_id"].take(piece_rows),
                "digest": batch["digest"].take(piece_rows),
                "start": starts + (np.array(doc_offsets) - bounds[:-1])[segment_ids],
                "n_windows": stops - starts,
                "key": keys.view(np.int64),
                "n_anchors": n_anchors,
            }
            if with_bytes:
                spans = zip(starts.tolist(), (stops + window - 1).tolist())
                pieces["bytes"] = [data[start:end] for start, end in spans]
            yield pa.record_batch(pieces)


def _iter_chunks(
    batch: pa.RecordBatch, window: int
) -> Iterator[list[tuple[int, int, bytes]]]:
    """Yield cache-sized chunks of (row index, start, bytes) covering the requested windows."""
    chunk, size = [], 0
    texts = zip(batch["bytes"], batch["start"].to_pylist(), batch["ranges"].to_pylist())
    for row_index, (value, doc_offset, ranges) in enumerate(texts):
        text = value.as_py()
        for window_range in ranges:
            stop = min(window_range["stop"], len(text) - window + 1)
            for start in range(window_range["first"], stop, _CHUNK_BYTES):
                segment = text[start : min(start + _CHUNK_BYTES, stop) + window - 1]
                chunk.append((row_index, doc_offset + start, segment))
                size += len(segment)
                if size >= _CHUNK_BYTES:
                    yield chunk
                    chunk, size = [], 0
    if chunk:
        yield chunk


def _find_piece_boundaries(
    data: bytes, bounds: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, ...]:
    anchors = _find_anchors(data, window, anchor)
    is_start = np.append(True, anchors[1:] != anchors[:-1])
    is_start[bounds[:-1]] = True
    starts = np.flatnonzero(is_start)
    segment_ids = np.searchsorted(bounds, starts, side="right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(anchors)), bounds[segment_ids + 1] - window + 1
    )
    in_segment = starts < stops
    segment_ids = segment_ids[in_segment]
    starts = starts[in_segment]
    stops = stops[in_segment]

    words = _uint64_at_offsets(data)
    anchor_starts = anchors[starts]
    keys = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, anchor - MIN_ANCHOR, MIN_ANCHOR), anchor - MIN_ANCHOR]:
        keys = _mix_hashes(keys + words[anchor_starts + offset])

    # In periodic text the same anchor recurs every period; merge those adjacent runs into a piece.
    is_boundary = (
        (keys[1:] != keys[:-1])
        | (np.diff(segment_ids) != 0)
        | (np.diff(starts // anchor) != 0)
    )
    first_idx = np.flatnonzero(np.append(True, is_boundary))
    last_idx = np.flatnonzero(np.append(is_boundary, True))
    return (
        segment_ids[first_idx],
        starts[first_idx],
        stops[last_idx],
        keys[first_idx],
        last_idx - first_idx + 1,
    )


def _find_anchors(data: bytes, window: int, anchor: int) -> np.ndarray:
    """Return the start offset of each window's anchor, choosing the leftmost on ties."""
    words = _uint64_at_offsets(data)
    count = len(data) - anchor + 1
    ranks = (
        words[:count] * _MIX_A + words[anchor - MIN_ANCHOR :] * _MIX_B
    ) & ~_POSITION_MASK
    ranks |= np.arange(count, dtype=np.uint64)
    span, n_candidates = 1, window - anchor + 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        span = span + step
    return (ranks & _POSITION_MASK).view(np.int64)


def _uint64_at_offsets(data: bytes) -> np.ndarray:
    """View the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray((len(data) - MIN_ANCHOR + 1,), "<u8", data, strides=(1,))


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = values * _MIX_A
    return (mixed ^ (mixed >> np.uint64(31))) * _MIX_B
