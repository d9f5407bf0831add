"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Exact duplicates share a fingerprint, which is searched only once; `covering` finds the edges
between distinct fingerprints. Each near-duplicate group is a connected component of that graph.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, struct, zeroifnull
from xxhash import xxh64_intdigest

from tillhouse.llm.columns import text_bytes, text_digest, pack_row
from tillhouse.llm.covering import find_spanning_edges
from tillhouse.llm.workers import ship_library
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.skew import join_parent, with_group_summary
from tillhouse.sources.scratch import release, stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

_SHINGLES_PER_CHUNK = 1 << 16


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (64 bits as a long) and `component_id`.

    Fingerprints match if they differ in at most `max_distance` bits, and `component_id` is the
    smallest id in the row's connected component. Null and blank texts have fingerprint zero and
    match like any other. Duplicate rows are all returned. Rows with null ids take part in matching,
    but `component_id` is null only if every id in the component is null.
    """
    fingerprints = _compute_fingerprints(docs, col("doc_id"), shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance)
    min_doc_id = F.min("first").alias("component_id")
    labeled_clusters = with_group_summary(
        clusters, "component", ["fingerprint"], [min_doc_id]
    )
    labels = stage(labeled_clusters.select("fingerprint", "component_id"))
    return join_parent(fingerprints, labels, "fingerprint").select(
        col("name").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest `doc_id` in each group, preserving all its columns.

    Null ids sort last, and a hash of the text breaks ties between equal ids. Among rows with the
    same id and text, an arbitrary one is kept.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"),
        zeroifnull("doc_id").alias("id"),
        text_digest().alias("digest"),
    )
    fingerprints = _compute_fingerprints(docs, row_key, shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance)
    canonical_keys = stage(
        clusters.groupBy("component").agg(F.min("first").alias("name")).select("name.*")
    )
    release(fingerprints)
    # With flat, non-null join keys, the join reuses the shuffle from dropDuplicates.
    keyed_docs = docs.select(row_key.alias("name"), pack_row()).select("name.*", "row")
    deduplicated = keyed_docs.dropDuplicates(canonical_keys.columns)
    return deduplicated.join(canonical_keys, canonical_keys.columns, "semi").select(
        "row.*"
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the bits that are set in over half of the shingle hashes.

    Only ASCII letters are lowercased. A text shorter than `shingle_words` words is one shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _compute_fingerprints(
    docs: DataFrame, row_key: Column, shingle_words: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    ship_library(docs.sparkSession)

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return stage(
        docs.select(
            row_key.alias("name"), fingerprint_udf(text_bytes()).alias("fingerprint")
        )
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct `fingerprint` with its smallest row key (`first`) and `component`."""
    nodes = stage(fingerprints.groupBy("fingerprint").agg(F.min("name").alias("first")))
    components = connected_components(
        find_spanning_edges(nodes.select("fingerprint"), max_distance)
    )
    return nodes.join(components, col("fingerprint") == col("node"), "left").select(
        "fingerprint", "first", coalesce("component", "fingerprint").alias("component")
    )
