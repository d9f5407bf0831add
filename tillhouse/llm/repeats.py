"""Byte-exact substring deduplication: find and remove passages that repeat in a corpus.

A suffix array of the whole corpus would not fit on one machine, so it is partitioned by content:

1. Split texts into `pieces`. All occurrences of a window fall in pieces with the same key.
2. Shuffle only the keys first, and prune pieces whose key is unique. This eliminates most pieces.
3. Deduplicate the remaining pieces and partition them by key. Pieces with a hot key are split
   again with a longer anchor; at the full window length, each key has a single distinct piece.
4. In each task, build a `suffix_array` over a few thousand pieces at a time and scan it for maximal
   repeats, then join these back to every location of their pieces. The join does not shuffle the
   locations of very frequent pieces.

Hashes are only used to co-locate candidates. Passage equality is decided by comparing bytes.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce
from hashlib import sha256
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.columns import text_bytes, text_digest
from tillhouse.llm.passages import merge_repeat_fragments
from tillhouse.llm.pieces import MIN_ANCHOR, split_into_pieces
from tillhouse.llm.suffix_array import maximal_repeats
from tillhouse.llm.workers import ship_library, rebatch_by_key
from tillhouse.operators.keys import split_by_existence
from tillhouse.operators.skew import join_parent
from tillhouse.sources.scratch import release, restage, stage

MIN_BYTES = 200
MAX_PIECES_PER_KEY = 4096

_END_OF_TEXT = 2**62
_REPEAT_COLUMNS = {
    "repeat_id": "binary",
    "n_bytes": "long",
    "n_occurrences": "long",
    "piece": "binary",
    "offset": "long",
}
_ROWS_PER_BATCH = 20_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def find_repeat_groups(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_pieces: int = MAX_PIECES_PER_KEY
) -> DataFrame:
    """Return each repeat occurrence: `repeat_id`, `n_bytes`, `n_occurrences`, `doc_id`, `start`.

    Each group is a maximal repeat with all its occurrences: extending it by a byte on either side
    would exclude some of them. Every repeated substring of length `min_bytes` is contained in the
    group with exactly the same occurrences. Repeats that arise only from the overlap of several
    such groups may be omitted, because their count is quadratic in the size of a near-duplicate
    cluster. Nulls and duplicate rows are handled as in `remove_repeats`.
    """
    texts = _prepare_texts(docs)
    with _eager_shuffle_cleanup(docs.sparkSession):
        pieces = _candidate_pieces(texts, min_bytes, max_pieces)
        matches = join_parent(
            _piece_locations(pieces),
            stage(_repeats_by_piece(pieces, min_bytes)),
            "piece",
        )
        matches = matches.select("doc_id", "digest", "start", inline("repeats"))
        fragments = stage(
            matches.withColumn("start", expr("start + offset")).drop("offset")
        )
        groups = merge_repeat_fragments(fragments, texts, min_bytes)
    release(fragments)
    return groups


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_pieces: int = MAX_PIECES_PER_KEY
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, removed `spans` (`start`, `end`) and `kept` bytes.

    A byte is removed if it falls in a window of `min_bytes` UTF-8 bytes that also occurs at another
    position, in the same text or a different one. The first occurrence is removed too, and span
    boundaries may split a multi-byte character. Null text is treated as empty. Duplicate rows are
    all returned and count as repeats of each other; ids may be null or non-unique.
    """
    texts = _prepare_texts(docs)
    with _eager_shuffle_cleanup(docs.sparkSession):
        pieces = _candidate_pieces(texts, min_bytes, max_pieces)
        # All repeats in a piece overlap, so their union is one contiguous span.
        piece_spans = stage(
            _find_repeats_in_pieces(pieces, min_bytes)
            .groupBy("piece")
            .agg(
                F.min("offset").alias("from"),
                F.max(expr("offset + n_bytes")).alias("to"),
            )
        )
        bounds = {"start": col("start") + col("from"), "end": col("start") + col("to")}
        unmerged_spans = join_parent(
            _piece_locations(pieces), piece_spans, "piece"
        ).withColumns(bounds)
        spans = restage(_merge_spans(unmerged_spans), piece_spans)

    remove_spans_udf = arrow_udf(_remove_spans, "binary")
    affected_bytes = when(isnotnull("spans"), col("bytes"))
    return _hash_join_texts(texts, spans).select(
        "doc_id",
        octet_length("bytes").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        coalesce(remove_spans_udf(affected_bytes, "spans"), "bytes").alias("kept"),
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a step's shuffle files once its result is staged, without waiting for GC."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous)


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"),
        text_digest().alias("digest"),
        lit(0).alias("start"),
        text_bytes().alias("bytes"),
    )


def _hash_join_texts(texts: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left join one small row to each text, using a shuffle hash join to avoid sorting the texts."""
    renamed = metadata.withColumnsRenamed({"doc_id": "its_id", "digest": "its_digest"})
    condition = col("doc_id").eqNullSafe(col("its_id")) & (
        col("digest") == col("its_digest")
    )
    return texts.join(renamed.hint("shuffle_hash"), condition, "left")


def _range_struct(first: Column, stop: Column) -> Column:
    return struct(first.cast("long").alias("first"), stop.alias("stop"))


def _all_windows() -> Column:
    return array(_range_struct(lit(0), lit(_END_OF_TEXT)))


def _candidate_pieces(texts: DataFrame, window: int, max_pieces: int) -> DataFrame:
    """Return pieces covering every repeated window, at most `max_pieces` distinct ones per key."""
    if window < MIN_ANCHOR:
        raise ValueError(f"Repeats must be at least {MIN_ANCHOR} bytes long.")
    ship_library(texts.sparkSession)
    anchor, *longer_anchors = (
        max(window * percent // 100, MIN_ANCHOR) for percent in (28, 80, 100)
    )
    ranges = _candidate_ranges(texts, window, anchor)
    candidates = _hash_join_texts(texts, ranges).withColumn(
        "ranges", coalesce("ranges", _all_windows())
    )
    pieces = restage(split_into_pieces(candidates, window, anchor), ranges)
    finalized = []
    for anchor in longer_anchors:
        piece_counts = pieces.groupBy("key").agg(
            count_distinct(xxhash64("bytes")).alias("size")
        )
        hot_keys = stage(piece_counts.filter(col("size") > max_pieces))
        if hot_keys.isEmpty():
            break
        hot_pieces, cold_pieces = split_by_existence(pieces, hot_keys, "key")
        finalized.append(cold_pieces)
        pieces = stage(
            split_into_pieces(
                hot_pieces.withColumn("ranges", _all_windows()), window, anchor
            )
        )
    return reduce(DataFrame.unionByName, finalized, pieces)


def _candidate_ranges(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """For each text with unique-key pieces, return the window `ranges` outside those pieces."""
    keys = split_into_pieces(
        texts.withColumn("ranges", _all_windows()), window, anchor, with_bytes=False
    )
    location_aggs = [
        F.min(name).alias(name) for name in ("doc_id", "digest", "start", "n_windows")
    ]
    unique_keys = (
        keys.groupBy("key")
        .agg(F.sum("n_anchors").alias("n"), *location_aggs)
        .filter(col("n") == 1)
    )
    piece_range = _range_struct(col("start"), col("start") + col("n_windows"))
    gaps = zip_with(
        array_prepend("cleared.stop", lit(0).cast("long")),
        array_append("cleared.first", _END_OF_TEXT),
        _range_struct,
    )
    return stage(
        unique_keys.groupBy("doc_id", "digest")
        .agg(sort_array(collect_list(piece_range)).alias("cleared"))
        .select(
            "doc_id",
            "digest",
            F.filter(gaps, lambda gap: gap.first < gap.stop).alias("ranges"),
        )
    )


def _piece_locations(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        unhex(sha2("bytes", 256)).alias("piece"), "doc_id", "digest", "start"
    )


def _find_repeats_in_pieces(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Return each repeat with every distinct `piece` containing it and its `offset` in the piece."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _REPEAT_COLUMNS.items()
    )
    return (
        pieces.groupBy("key", "bytes")
        .count()
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(partial(_scan_batches, min_bytes), schema)
    )


def _repeats_by_piece(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Collect the `repeats` of each distinct `piece`. The piece length bounds the array size."""
    repeat = struct("repeat_id", "n_bytes", "n_occurrences", "offset")
    by_piece = _find_repeats_in_pieces(pieces, min_bytes).groupBy("piece")
    return by_piece.agg(collect_list(repeat).alias("repeats"))


def _scan_batches(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in rebatch_by_key(batches, "key")
        for row in _scan_batch(batch, min_bytes)
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), names=list(_REPEAT_COLUMNS))


def _scan_batch(batch: pa.RecordBatch, min_bytes: int) -> Iterator[tuple]:
    pieces = batch["bytes"].to_pylist()
    counts = batch["count"].to_numpy().tolist()
    digests = [sha256(piece).digest() for piece in pieces]
    for repeat, occurrences in maximal_repeats(pieces, counts, min_bytes):
        group = (
            sha256(repeat).digest(),
            len(repeat),
            sum(counts[piece_idx] for piece_idx, _ in occurrences),
        )
        yield from (
            (*group, digests[piece_idx], offset) for piece_idx, offset in occurrences
        )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `spans` array for each text."""
    window_spec = Window.partitionBy("doc_id", "digest").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy("doc_id", "digest", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id", "digest")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def strip_spans(text: bytes, ranges: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in ranges)]
        ends = [*(span["start"] for span in ranges), len(text)]
        return b"".join(text[start:end] for start, end in zip(starts, ends))

    rows = zip(texts, spans.to_pylist())
    return pa.array(
        [ranges and strip_spans(text.as_py(), ranges) for text, ranges in rows],
        pa.binary(),
    )
