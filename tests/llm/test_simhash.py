"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import re
from functools import cache
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.building import create_dataframe
from tests.comparison import assert_same_rows, sorted_rows
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    make_near_duplicate,
    random_text,
    read_sample_rows,
    with_edge_case_rows,
    split_words,
)
from tests.plans import plan_of
from tillhouse.llm import queries
from tillhouse.llm.covering import covering_masks, find_spanning_edges
from tillhouse.llm.simhash import drop_near_duplicates, near_duplicate_groups


@cache
def plain_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in groups[a]:
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return groups


def group_by_hamming_distance(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    return reference_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius),
    )


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, plain_fingerprint(text)) for doc_id, text in rows]
    groups = group_by_hamming_distance({fp for _, fp in fingerprints}, 3)
    for doc_id, fp in fingerprints:
        ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in groups[fp] and other_id is not None
        ]
        yield doc_id, fp, min(ids, default=None)


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    revisions = [random_text(rng, 400)]
    for _ in range(60):
        revisions.append(make_near_duplicate(rng, revisions[-1]))
    unrelated_texts = [random_text(rng, size) for size in (30, 30, 70_000)]
    return with_edge_case_rows(
        [*unrelated_texts, *rng.sample(revisions, 61), *[revisions[5].upper()] * 20]
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_every_bit_difference_within_radius_is_excluded_by_a_mask(radius):
    for fixed_bits in (0, covering_masks(3)[-1]):
        masks = covering_masks(radius, fixed_bits)
        free_bits = [1 << bit for bit in range(64) if not fixed_bits >> bit & 1]
        assert all(mask & fixed_bits == fixed_bits != mask for mask in masks)
        assert all(
            any(not m & sum(bits) for m in masks)
            for bits in combinations(free_bits, radius)
        )


@pytest.mark.parametrize("max_bucket", [8, 2048])
def test_splitting_oversized_buckets_preserves_connected_components(spark, max_bucket):
    rng = Random(2)
    bit_flips = [rng.sample(range(64), rng.randint(2, 4)) for _ in range(150)]
    fingerprints = {
        (0x5DEECE66D ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
    }
    edges = find_spanning_edges(
        create_dataframe(spark, "fingerprint BIGINT", zip(fingerprints)), 3, max_bucket
    )
    expected = group_by_hamming_distance(fingerprints, 3)
    assert 1 < len(set(expected.values())) < len(fingerprints)
    assert reference_components(fingerprints, sorted_rows(edges)) == expected


def test_groups_match_pairwise_reference(spark, rows, split_joins):
    actual = near_duplicate_groups(create_documents_df(spark, rows)).collect()
    assert_same_rows(
        [(doc_id, fp % 2**64, group) for doc_id, fp, group in actual],
        reference_duplicate_groups(rows),
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark, rows):
    docs = create_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    deduplicated = deduplicated.collect()
    group_ids = {fp: group for _, fp, group in reference_duplicate_groups(rows)}
    groups = group_by_hamming_distance(set(group_ids), 3)
    assert set(deduplicated) <= set(docs.collect())
    assert all(
        row.doc_id == group_ids[plain_fingerprint(row.text)] for row in deduplicated
    )
    assert len({groups[plain_fingerprint(row.text)] for row in deduplicated}) == len(
        deduplicated
    )
    assert len(deduplicated) == len(set(groups.values()))


def test_deduplication_shuffles_texts_and_group_representatives_once_each(
    spark, sample_folder, split_joins
):
    docs = spark.read.parquet(f"{sample_folder}/documents.parquet")
    shuffles = re.findall(r"\) Exchange\nInput.*", plan_of(drop_near_duplicates(docs)))
    assert len(shuffles) == 2


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_sample_corpus_report_matches_reference(spark, sample_folder):
    expected = reference_duplicate_groups(
        read_sample_rows(sample_folder, "documents", "doc_id", "text")
    )
    assert_same_rows(
        queries.simhash_groups(spark, sample_folder),
        [(doc_id, f"{fp:016x}", group) for doc_id, fp, group in expected],
    )
