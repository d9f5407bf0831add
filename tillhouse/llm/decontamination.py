"""Detect and remove benchmark contamination in training documents.

Text is lowercased (A to Z only) and split on non-alphanumeric ASCII characters. Documents are
scanned map-side with a suffix automaton built from the benchmark items. A benchmark too large for
one automaton is processed in blocks and the matches are merged, which does not affect the result.
"""

import re
import string
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    sha2,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.automaton import SuffixAutomaton
from tillhouse.llm.columns import text_bytes, pack_row
from tillhouse.llm.workers import ship_library
from tillhouse.operators.skew import join_parent
from tillhouse.sources.scratch import stage

WINDOW_WORDS = 13
MAX_HIT_PERCENT = 5

# Maximum benchmark words per broadcast automaton. Each word takes about half a kilobyte.
BLOCK_WORDS = 400_000

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALISED = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_MATCH_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "spans": _SPANS_TYPE,
        "item_ids": pa.list_(pa.string()),
        "remainder": pa.binary(),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_hit_percent: int = MAX_HIT_PERCENT,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans`, sorted `item_ids` and `contaminated` per row.

    A word is a hit if it is part of a match of `window` consecutive words from an item, or of a
    whole shorter item. `spans` are the zero-based, end-exclusive ranges of hit words. A document
    is contaminated if it has hits and they make up at least `max_hit_percent` of its words.

    Null text has no words, and empty items match nothing. Item ids are cast to strings and
    deduplicated, with null treated as the empty string. Duplicate documents are all returned.
    """
    scanned = _scan_for_matches(
        docs.select("doc_id", "text"), benchmark, window, block_words
    )
    is_contaminated = _is_contaminated(max_hit_percent).alias("contaminated")
    return scanned.select("doc_id", "found.*", is_contaminated).drop("remainder")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_hit_percent: int = MAX_HIT_PERCENT,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Drop contaminated rows and remove matched spans from the `text` of the remaining rows.

    Rows without a match (including those with null text) and all other columns are unchanged.
    """
    scanned = _scan_for_matches(
        docs.select(pack_row(), "text"), benchmark, window, block_words
    )
    text = coalesce(col("found.remainder").cast("string"), "row.text")
    uncontaminated = scanned.where(~_is_contaminated(max_hit_percent))
    return uncontaminated.select(
        col("row").withField("text", text).alias("row")
    ).select("row.*")


def _is_contaminated(max_hit_percent: int) -> Column:
    result = col("found")
    return (result.n_hit > 0) & (100 * result.n_hit >= max_hit_percent * result.n_words)


def _scan_for_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Add the `found` struct. Matches from earlier blocks are staged and merged in the last scan."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    ship_library(docs.sparkSession)
    broadcast = docs.sparkSession.sparkContext.broadcast
    docs = docs.withColumn("digest", sha2(text_bytes(), 256))
    empty_spans = array().cast(from_arrow_type(_SPANS_TYPE))
    blocks = _blocks(benchmark, window, block_words)
    staged_matches = []
    automaton = broadcast(SuffixAutomaton(next(blocks), window))
    for block in blocks:
        matches = docs.select(
            "digest", _match_column(automaton, empty_spans).alias("found")
        )
        matches = matches.where("found.n_hit > 0").select(
            "digest", "found.spans", "found.item_ids"
        )
        staged_matches.append(stage(matches.distinct()))
        automaton.destroy()
        automaton = broadcast(SuffixAutomaton(block, window))
    if not staged_matches:
        return docs.withColumn("found", _match_column(automaton, empty_spans))

    agg_exprs = [
        flatten(collect_list(name)).alias(name) for name in ("spans", "item_ids")
    ]
    prior_matches = stage(
        reduce(DataFrame.union, staged_matches).groupBy("digest").agg(*agg_exprs)
    )
    item_ids = sort_array(array_union("found.item_ids", coalesce("item_ids", array())))
    return (
        join_parent(docs, prior_matches, "digest", "left")
        .withColumn("found", _match_column(automaton, coalesce("spans", empty_spans)))
        .withColumn("found", col("found").withField("item_ids", item_ids))
    )


def _blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[list]:
    """Yield one or more blocks of items, each with at most `block_words` words or one window."""
    block, word_count = [], 0
    for item_id, words in _split_benchmark_items(
        benchmark, window, max(block_words, window)
    ):
        if block and word_count + len(words) > block_words:
            yield block
            block, word_count = [], 0
        block.append((item_id, words))
        word_count += len(words)
    yield block


def _split_benchmark_items(
    benchmark: DataFrame, window: int, max_words: int
) -> Iterator[tuple[str, list]]:
    """Yield `(item_id, words)`, chunking long items with enough overlap to keep every window."""
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")), text_bytes()
    )
    for item_id, text in items.toLocalIterator():
        if words := bytes(text).translate(_NORMALISED).split():
            for start in range(
                0, max(len(words) - window, 0) + 1, max_words - window + 1
            ):
                yield item_id, words[start : start + max_words]


def _match_column(automaton: Broadcast, prior_spans: Column) -> Column:
    @arrow_udf(from_arrow_type(_MATCH_RESULT_TYPE))
    def match_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts, spans.to_pylist())
        return pa.array(
            [_find_matches(automaton.value, t.as_py(), prior) for t, prior in rows],
            _MATCH_RESULT_TYPE,
        )

    # Mark as nondeterministic so the optimiser does not rerun the UDF for a filter on its result.
    return match_udf.asNondeterministic()(text_bytes(), prior_spans)


def _find_matches(
    automaton: SuffixAutomaton, text: bytes, prior_spans: list[dict]
) -> dict:
    normalised = text.translate(_NORMALISED)
    words = normalised.split()
    hits = [(span["start"], span["end"]) for span in prior_spans]
    item_id_sets = set()
    for start, end, item_ids in automaton.occurrences(words):
        hits.append((start, end))
        item_id_sets.add(item_ids)
    spans = _merge_spans(hits)
    return {
        "n_words": len(words),
        "n_hit": sum(end - start for start, end in spans),
        "spans": spans,
        "item_ids": sorted(set().union(*item_id_sets)),
        "remainder": _remove_spans(spans, text, normalised) if spans else None,
    }


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    spans: list[tuple[int, int]], text: bytes, normalised: bytes
) -> bytes:
    word_offsets = [word.span() for word in re.finditer(rb"[^ ]+", normalised)]
    boundaries = [
        0,
        *chain(
            *(
                (word_offsets[start][0], word_offsets[end - 1][1])
                for start, end in spans
            )
        ),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
