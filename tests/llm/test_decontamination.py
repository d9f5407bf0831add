"""Tests for benchmark decontamination against a brute-force n-gram lookup."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random
from unittest.mock import Mock

import pytest

from tests.building import create_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    random_text,
    read_sample_rows,
    with_edge_case_rows,
)
from tillhouse.llm import decontamination, queries
from tillhouse.llm.automaton import SuffixAutomaton
from tillhouse.llm.decontamination import decontaminate, find_contamination

ITEMS_SCHEMA = "item_id long, text string"


def reference_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_windows(items, window_size):
    windows = defaultdict(set)
    for item_id, words in items:
        for start in range(max(len(words) - window_size + 1, 1) if words else 0):
            windows[tuple(words[start : start + window_size])].add(item_id)
    return windows


def reference_occurrences(windows, words):
    return {
        (start, start + size, frozenset(windows[ngram]))
        for size in set(map(len, windows))
        for start in range(len(words) - size + 1)
        if (ngram := tuple(words[start : start + size])) in windows
    }


def reference_findings(rows, items):
    tokenized_items = [
        ("" if item_id is None else str(item_id), reference_words(text))
        for item_id, text in items
    ]
    windows = reference_windows(tokenized_items, 13)
    for doc_id, text in rows:
        words = reference_words(text)
        matches = reference_occurrences(windows, words)
        n_matched_words = len(
            {n for start, end, _ in matches for n in range(start, end)}
        )
        item_ids = sorted(
            {item_id for *_, matched_ids in matches for item_id in matched_ids}
        )
        yield doc_id, len(
            words
        ), n_matched_words, item_ids, n_matched_words > 0 and 20 * n_matched_words >= len(
            words
        )


def test_automaton_finds_all_windows_in_repetitive_text():
    rng = Random(1)
    for _ in range(2000):
        items = [
            (str(n), rng.choices("ab", k=rng.randrange(9)))
            for n in range(rng.randrange(5))
        ]
        window_size = rng.randint(1, 5)
        words = rng.choices("aaabbbc", k=30)
        matches = set(SuffixAutomaton(items, window_size).occurrences(words))
        assert matches == reference_occurrences(
            reference_windows(items, window_size), words
        )


@pytest.mark.parametrize("block_words", [45, 1000])
def test_findings_are_independent_of_block_size(spark, block_words):
    rng = Random(2)
    first, second, third = (random_text(rng, 40) for _ in range(3))
    items = [
        (2, first),
        (10, f"{first[:120]} x"),
        (10, second),
        (None, third),
        (4, "two_Words!"),
    ]
    items += [(5, None), (6, "?!"), (7, "école")]
    uppercase_variant = re.sub("[a-z]+", lambda match: match[0].upper(), first).replace(
        " ", " - "
    )
    texts = [
        first,
        uppercase_variant,
        second[:60],
        f"{first} {second}",
        f"{random_text(rng, 50_000)} {third}",
    ]
    rows = with_edge_case_rows(texts)
    docs = create_documents_df(spark, rows)
    benchmark_df = create_dataframe(spark, ITEMS_SCHEMA, items)
    findings_df = find_contamination(docs, benchmark_df, block_words=block_words)
    assert_same_rows(findings_df.drop("spans"), reference_findings(rows, items))


def test_splits_oversized_item_across_blocks_without_losing_windows(spark, monkeypatch):
    words = random_text(Random(4), 70).split()
    rows = [
        (n, " ".join(words[n : n + size])) for n in range(70) for size in (12, 13, 70)
    ]
    items = [(1, " ".join(words))]
    automaton_spy = Mock(wraps=SuffixAutomaton)
    monkeypatch.setattr(decontamination, "SuffixAutomaton", automaton_spy)
    findings_df = find_contamination(
        create_documents_df(spark, rows),
        create_dataframe(spark, ITEMS_SCHEMA, items),
        block_words=40,
    )
    assert_same_rows(findings_df.drop("spans"), reference_findings(rows, items))
    blocks = [call.args[0] for call in automaton_spy.call_args_list]
    assert [sum(len(chunk) for _, chunk in block) for block in blocks] == [40, 40, 14]


def test_drops_contaminated_documents_and_strips_matches_below_threshold(spark):
    rng = Random(3)
    item_text = random_text(rng, 13)
    prefix = random_text(rng, 200)
    suffix = random_text(rng, 47)
    clean_rows = [(3, None), (4, item_text.rpartition(" ")[0]), (None, "")]
    rows = [
        (1, f"{prefix} {item_text} {suffix}"),
        (2, f"{prefix} ({item_text}) {suffix} more"),
        *clean_rows * 2,
    ]
    docs = create_documents_df(spark, rows)
    cleaned_df = decontaminate(
        docs, create_dataframe(spark, ITEMS_SCHEMA, [(1, item_text)])
    )
    assert cleaned_df.columns == docs.columns
    trimmed_row = (2, f"{prefix} () {suffix} more")
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), [trimmed_row, *clean_rows * 2]
    )


def test_empty_tables(spark):
    docs = create_documents_df(spark, [(1, "a b")])
    benchmark_df = create_dataframe(spark, ITEMS_SCHEMA, [(1, "a")])
    assert find_contamination(docs, benchmark_df.limit(0)).collect() == [
        (1, 2, 0, [], [], False)
    ]
    assert find_contamination(docs.limit(0), benchmark_df).isEmpty()


def test_benchmark_overlap_matches_reference_on_sample_corpus(spark, larger_folder):
    rows = read_sample_rows(larger_folder, "documents", "doc_id", "text")
    findings = reference_findings(
        rows, read_sample_rows(larger_folder, "benchmark", "item_id", "text")
    )
    expected = [
        (
            *id_and_counts,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *id_and_counts, item_ids, is_contaminated in findings
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, larger_folder), expected)
