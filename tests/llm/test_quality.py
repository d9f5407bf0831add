"""Test quality metrics against a plain Python reference, and the filter policies built on them."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.building import create_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    make_near_duplicate,
    random_text,
    read_sample_rows,
    with_edge_case_rows,
    split_words,
)
from tests.plans import plan_of
from tillhouse.llm import quality, queries

BASE_METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    word_chars = sum(map(len, words))
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.fixture(scope="module")
def cases():
    """Return a clean text and, for each rule, a synthetic text that violates only that rule."""
    rng = Random(7)
    return {
        "": random_text(rng, 10),
        "too_few_words": random_text(rng, 9),
        "repeated_windows": " ".join(
            [random_text(rng, 6)] * 2 + [random_text(rng, 40)]
        ),
        "many_symbols": random_text(rng, 30).replace(" ", "# ", 4),
        "repeated_lines": "\n".join(
            f"{random_text(rng, 9)}\nread more" for _ in range(4)
        ),
        "odd_word_length": " ".join(
            random_text(rng, 4).replace(" ", "") for _ in range(20)
        ),
        "few_letters": " ".join([random_text(rng, 10), *map(str, range(1000, 1010))]),
        "shouting": random_text(rng, 30).upper(),
        "abusive": f"{random_text(rng, 30)} Idiot! {random_text(rng, 30)} (moron)",
    }


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_metrics_match_reference(spark, monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda word: lit(-1).cast("long"))
    rng = Random(8)
    parts = ["a ", "a ", "b ", "é😀\t", "a\n", "#|\r\n", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    long_text = random_text(rng, 60_000)
    rows = with_edge_case_rows(
        [*texts, "x " * 5, "x " * 6, "x " * 50_000, f"{long_text} {long_text[:900]}"]
    )
    ledger = quality.build_ledger(create_documents_df(spark, rows))
    assert_same_rows(
        ledger.select(BASE_METRIC_COLUMNS), [reference_metrics(*row) for row in rows]
    )


def test_letter_word_count_includes_words_with_any_letter(spark):
    rows = with_edge_case_rows(["1 a 22 3b c4 -é- 😀 𝒜 漢 ?!", "12", "1\n2\tx\r3"])
    expected = [
        (n, sum(any(map(str.isalpha, word)) for word in split_words(text)))
        for n, text in rows
    ]
    ledger = quality.build_ledger(create_documents_df(spark, rows))
    assert_same_rows(ledger.select("doc_id", "n_letter_words"), expected)


def test_each_rule_sets_its_own_bit_and_policies_apply_only_their_rules(spark, cases):
    ledger = quality.build_ledger(
        create_documents_df(spark, enumerate(cases.values()))
    ).orderBy("doc_id")
    assert [row.failure_bits for row in ledger.collect()] == [
        0,
        *(1 << n for n in range(8)),
    ]
    for policy in (
        quality.BASE_POLICY,
        quality.WELL_FORMED_POLICY,
        quality.CURRENT_POLICY,
    ):
        result_df = quality.apply_policy(ledger, policy).select(
            "kept", "failed_rules", "policy"
        )
        failed_rules = [rule if rule in policy.rules else "" for rule in cases]
        assert result_df.collect() == [
            (not rule, rule, policy.version) for rule in failed_rules
        ]


def test_insult_count_supports_custom_multilingual_word_lists(spark):
    # The insults are made up for the test.
    docs = create_documents_df(
        spark, [(1, "Élork, élorks und ÉLORK! g*rk gork grk ^zop idiot")]
    )
    word_lists = (quality.INSULTS, ["élork", "g*rk", "^zop", ""], [])
    assert [
        quality.build_ledger(docs, words).first().n_insults for words in word_lists
    ] == [1, 4, 0]


def test_learns_insults_for_each_language_and_flags_unlabelled_documents(
    spark, tmp_path
):
    # The insults are made up for the test.
    rng = Random(10)
    insults = {lang: random_text(rng, 4).split() for lang in ("de", "es", "fr", None)}
    rows, toxic_ids = [], set()
    for doc_id, lang in enumerate([*insults] * 40):
        text = f"{random_text(rng, 60)} ordinary"
        if doc_id % 3 == 0:
            text += " " + ", ".join(rng.sample(insults[lang], 3)).title()
            toxic_ids.add(doc_id)
        rows.append((doc_id, text, lang))
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(120)]

    # Benign words in a heavily duplicated toxic document must not be learned as insults.
    base_text = random_text(rng, 400)
    rows += [
        (n, f"{make_near_duplicate(rng, base_text)} idiot moron jerk", "de")
        for n in range(200, 210)
    ]
    rows.append((210, base_text, "de"))
    toxic_ids.update(range(200, 210))
    labels += [*((n, 1) for n in range(200, 210)), (None, 1), (210, None)]

    folder = str(tmp_path)
    docs = create_dataframe(spark, "doc_id long, text string, lang string", rows)
    docs.write.parquet(f"{folder}/documents.parquet")
    create_dataframe(spark, "doc_id long, toxic long", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    non_toxic_rows = [row[:1] for row in rows if row[0] not in toxic_ids]
    assert_same_rows(
        queries.quality_ledger(spark, folder).where("kept").select("doc_id"),
        non_toxic_rows,
    )
    filtered_df = corpus_pipeline.apply_quality_rules(spark, docs, folder)
    assert_same_rows(filtered_df.select("doc_id"), non_toxic_rows)


def test_filter_computes_metrics_once_without_shuffle_and_preserves_rows(
    spark, cases, tmp_path
):
    docs = create_documents_df(
        spark, [*enumerate(cases.values()), (0, cases[""]), (None, None)]
    )
    docs.write.parquet(str(tmp_path / "docs"))
    filtered_df = quality.filter_by_policy(spark.read.parquet(str(tmp_path / "docs")))
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df, docs.where("doc_id = 0"))
    assert plan_of(filtered_df).count("split(") == 1
    assert not re.search("Exchange|Python|Arrow|Pandas", plan_of(filtered_df))


def test_ablations_match_applying_modified_policy(spark):
    rng = Random(9)
    policy = quality.WELL_FORMED_POLICY
    rows = [
        (rng.getrandbits(8) & rng.getrandbits(8), rng.randrange(99)) for _ in range(400)
    ]

    def build_expected_row(rule, bit):
        passing_without_rule = {
            n for n, (bits, _) in enumerate(rows) if not bits & policy.mask & ~bit
        }
        passing_with_rule = {
            n for n, (bits, _) in enumerate(rows) if not bits & (policy.mask | bit)
        }
        dropped_word_counts = [
            rows[n][1] for n in passing_without_rule - passing_with_rule
        ]
        n_failing = sum(bool(bits & bit) for bits, _ in rows)
        return (
            rule,
            rule in policy.rules,
            n_failing,
            len(dropped_word_counts),
            sum(dropped_word_counts),
        )

    actual = quality.compute_rule_ablations(
        create_dataframe(spark, "failure_bits BIGINT, n_words BIGINT", rows), policy
    )
    assert_same_rows(
        actual, [build_expected_row(*item) for item in quality.RULE_BITS.items()]
    )


def test_empty_input_produces_empty_ledger(spark):
    ledger = quality.build_ledger(create_documents_df(spark, []))
    assert ledger.isEmpty() and quality.compute_rule_ablations(ledger).isEmpty()


def test_sample_corpus_report_agrees_with_labels(spark, larger_folder):
    report = queries.quality_ledger(spark, larger_folder)
    rows = read_sample_rows(larger_folder, "documents", "doc_id", "text")
    metrics = [reference_metrics(*row) for row in rows]
    assert_same_rows(
        report.select(*BASE_METRIC_COLUMNS, "base_failed"),
        [(*m, m[1] < 10 or 100 * m[5] > 20 * m[1]) for m in metrics],
    )
    assert report.where("base_failed AND kept").isEmpty()
    kept_by_id = dict(report.select("doc_id", "kept").collect())
    labels = read_sample_rows(larger_folder, "labels", "doc_id", "quality", "toxic")
    n_correct = sum(
        kept_by_id[doc_id] == (is_good and not is_toxic)
        for doc_id, is_good, is_toxic in labels
    )
    assert n_correct > 0.9 * len(labels)
