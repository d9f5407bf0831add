"""Test token encoding, counting and storage against the tokenizer run on unsplit texts."""

import os
import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.building import create_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    read_sample_rows,
    with_edge_case_rows,
)
from tillhouse.llm import queries, token_counts
from tillhouse.llm.encoding import Encoder, read_vocabulary
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.token_format import BATCH_SEQUENCES, TokenFile, pack, unpack


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_str(read_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    return with_edge_case_rows(
        random_text(rng, size) for size in (5, 40, 40, 300, 20_000, 9, 120)
    )


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_for_any_whitespace(file):
    vocabulary = read_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], file)))
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary)
    rng = Random(4)
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    parts = [
        *whitespace,
        *" \n" * 12,
        *"aé1.\0😀᠎​﻿",
        "the",
        "'s",
        "'",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5000)]
    for batch in ([], [""], [*filter(None, EDGE_CASE_TEXTS), *texts], texts):
        actual = [ids.tolist() for ids in encoder.encode(pa.array(batch, pa.binary()))]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


def test_token_lengths_count_full_text_of_every_row(spark, rows, plain_ids):
    expected = [(doc_id, len(plain_ids(text))) for doc_id, text in rows]
    assert_same_rows(
        token_counts.token_lengths(create_documents_df(spark, rows)), expected
    )


def test_histogram_yields_exact_truncation_totals_and_quantiles(spark, many_partitions):
    lengths = sorted(Random(5).choices([0, 1, 2, 5, 5, 5, 9, 30, 31, 2**33], k=64))
    histogram = token_counts.length_histogram(
        create_dataframe(spark, "n_tokens BIGINT", zip(lengths))
    )

    def count_retained(limit):
        return sum(min(n, limit) for n in lengths)

    def build_expected_row(length):
        tail_lengths = [n for n in lengths if n >= length]
        cumulative_count = sum(n <= length for n in lengths)
        totals = (len(tail_lengths), sum(tail_lengths), 64, sum(lengths))
        return (
            length,
            lengths.count(length),
            *totals,
            cumulative_count / 64,
            count_retained(length),
        )

    assert_same_rows(histogram, map(build_expected_row, set(lengths)))
    limits = [*range(33), 2**40]
    assert_same_rows(
        token_counts.truncated_totals(histogram, limits),
        [
            (
                limit,
                sum(n > limit for n in lengths),
                count_retained(limit),
                sum(lengths) - count_retained(limit),
            )
            for limit in limits
        ],
    )
    ranks = {0.0: 0, 0.25: 15, 0.5: 31, 0.51: 32, 1.0: 63}
    quantiles = token_counts.length_quantiles(histogram, list(ranks))
    assert_same_rows(
        quantiles, [(probability, lengths[rank]) for probability, rank in ranks.items()]
    )


@pytest.mark.parametrize(
    "sizes", [[1], [4, 4], [3, 9, 1], [4 * BATCH_SEQUENCES, 1], [2, 5000, 2]]
)
def test_pack_unpack_round_trips_across_boundaries(sizes):
    documents = [(n, np.arange(size, dtype=np.uint16)) for n, size in enumerate(sizes)]
    unpacked = [document for batch in unpack(pack(documents, 4)) for document in batch]
    assert [(n, ids.tolist()) for n, ids in unpacked] == [
        (n, ids.tolist()) for n, ids in documents
    ]


def test_token_files_store_all_ids_in_order_and_support_zero_copy_reads(
    spark, rows, plain_ids, tmp_path, many_partitions
):
    docs = create_documents_df(spark, Random(6).sample(rows, len(rows)))
    folder = str(tmp_path / "a b")
    manifest = write_token_files(
        docs, folder, end_id=7, sequence_length=16, file_tokens=100
    )
    (tmp_path / "a b" / "tokens-000000-0000-lost.arrows").write_text(
        "left by a lost executor"
    )

    stored_rows = read_token_files(spark, folder).orderBy("start").collect()
    decoded = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert_same_rows(
        decoded, [(doc_id, [*plain_ids(text), 7]) for doc_id, text in rows]
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *non_null_ids]
    assert [row.start + row.n_tokens for row in stored_rows] == [
        *accumulate(len(d[1]) for d in decoded)
    ]

    streamed_ids = []
    baseline_bytes = pa.total_allocated_bytes()
    for entry in manifest.orderBy("file_no").collect():
        file = TokenFile(f"{folder}/{entry.file}")
        sequences = [file[index] for index in range(len(file))]
        assert pa.total_allocated_bytes() <= baseline_bytes
        assert len(file) == entry.n_sequences == -(-entry.n_tokens // 16)
        assert all(len(ids) == len(mask) == 16 for ids, mask in sequences)
        streamed_ids += [
            i
            for ids, mask in sequences
            for i, is_token in zip(ids, mask.to_pylist())
            if is_token
        ]
    assert streamed_ids == [token for _, ids in decoded for token in ids]
    with pytest.raises(FileExistsError):
        write_token_files(docs.limit(1), folder, end_id=7)


def test_empty_input_produces_no_files_and_empty_histogram(spark, tmp_path):
    assert write_token_files(
        create_documents_df(spark, []), str(tmp_path), end_id=0
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert token_counts.length_histogram(
        token_counts.token_lengths(create_documents_df(spark, []))
    ).isEmpty()


def test_sample_corpus_reports_match_reference(spark, sample_folder, plain_ids):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_sample_rows(sample_folder, "documents", "doc_id", "text")
    ):
        ids = np.array([*plain_ids(text), 0], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert_same_rows(queries.token_file_checksums(spark, sample_folder), expected)
    totals = queries.token_histogram(spark, sample_folder).select(
        "total_docs", "total_tokens"
    )
    assert totals.first() == (len(expected), offset - len(expected))
