"""Test shard assignment against a reference that recursively splits hash buckets."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import coalesce, lit, xxhash64

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    random_text,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.plans import last_executed_plan
from tillhouse.llm import queries, sharding
from tillhouse.llm.sharding import assign_shards, write_shards


def utf8_length(text):
    return len((text or "").encode())


def split(rows, limit, shard_id=1):
    size = sum(utf8_length(text) for _, text, _ in rows)
    bit = 64 - shard_id.bit_length()
    if size <= limit or len(rows) == 1:
        return [(doc_id, text, shard_id, size) for doc_id, text, _ in rows]
    halves = ([row for row in rows if row[2] >> bit & 1 == side] for side in (0, 1))
    return [
        row
        for side, half in enumerate(halves)
        for row in split(half, limit, 2 * shard_id + side)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    return with_edge_case_rows(
        [*(random_text(rng, rng.randrange(40)) for _ in range(300)), "x" * 500_000]
    )


@pytest.mark.parametrize("limit, levels", [(2000, 12), (2000, 4), (10**6, 12)])
def test_splits_only_oversized_buckets(spark, rows, monkeypatch, limit, levels):
    monkeypatch.setattr(sharding, "_LEVELS_PER_PASS", levels)
    docs = create_documents_df(spark, rows)
    hashed_df = docs.select(
        "doc_id", "text", xxhash64("doc_id", coalesce("text", lit("")))
    )
    assigned_df = assign_shards(docs, limit).select(
        "doc_id", "text", "shard_id", "shard_bytes"
    )
    assert_same_rows(assigned_df, split(hashed_df.collect(), limit))


def test_duplicate_rows_exceeding_size_limit_span_multiple_shards(
    spark, rows, tmp_path, split_joins
):
    docs = create_documents_df(spark, rows[:50] + [(1, "é" * 50)] * 200)
    stored_df = write_shards(assign_shards(docs, 3000), str(tmp_path / "shards"))
    assert_same_rows(
        stored_df.drop("shard_id", "shard_bytes"), docs.drop("shard_id", "shard_slot")
    )
    shard_sizes = Counter()
    for row in stored_df.collect():
        shard_sizes[row.shard_id] += utf8_length(row.text)
    assert max(shard_sizes.values()) <= 3000
    assert_same_rows(
        stored_df.select("shard_id", "shard_bytes").distinct(), shard_sizes.items()
    )
    assert len(stored_df.inputFiles()) == len(shard_sizes)


@pytest.mark.parametrize("large_directory", [False, True])
def test_lookup_and_write_share_one_shuffle(
    spark, rows, tmp_path, settings, large_directory
):
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1" if large_directory else "10m"}
    )
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    stored_df = write_shards(
        assign_shards(create_documents_df(spark, rows), 4000), str(tmp_path / "shards")
    )
    shuffles = re.findall(r"[+:]- Exchange", last_executed_plan(spark))
    assert len(shuffles) == (
        2 if large_directory else 1
    ), "one for the rows, one for the directory"
    assert (
        len(stored_df.inputFiles())
        == stored_df.select("shard_id").distinct().count()
        > 8
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(
        assign_shards(create_documents_df(spark, [])), str(tmp_path / "shards")
    ).isEmpty()


def test_sample_corpus_report_matches_reference(spark, sample_folder):
    rows = read_sample_rows(sample_folder, "documents", "doc_id", "text")
    total_bytes = sum(utf8_length(text) for _, text in rows)
    expected = [(doc_id, utf8_length(text), 1, total_bytes) for doc_id, text in rows]
    assert_same_rows(queries.shard_contents(spark, sample_folder), expected)
