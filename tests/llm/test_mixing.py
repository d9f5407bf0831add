"""Tests for source mixing targets and sampling accuracy.

Expected targets are computed by hand or by iteratively redistributing the excess of capped sources.
"""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import col, expr, when

from tests.comparison import assert_same_rows
from tests.llm.corpus import create_documents_df, read_sample_rows, split_words
from tillhouse.llm import queries
from tillhouse.llm.mixing import MixConfig, mix_sources, plan_mix

# In code-point order, sources Z, a, e and é get weights 1, 2, 3 and 1; null gets weight 2.
ROWS = [
    *[(n, "w " * 10, "Z") for n in range(80)],
    (100, "w\tw", "a"),
    (100, "w\tw", "a"),
    (101, None, "a"),
    (102, "", "e"),
    (None, "w " * 150, "é"),
    (104, "w " * 46, None),
]


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = dict(zip(sorted_sources, cycle([1, 2, 3]))), {}
    while True:
        uncapped = [source for source in sorted_sources if source not in capped]
        remaining_budget = Fraction(sum(sizes.values()) - sum(capped.values()))
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def select_source_targets(plan_df):
    return plan_df.select("source", "source_size", "target").distinct()


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, split_joins):
    assert_same_rows(
        select_source_targets(plan_mix(create_documents_df(spark, ROWS))),
        [
            ("Z", 800, 425.0),
            ("a", 4, 12.0),
            ("e", 0, 0.0),
            ("é", 150, 425.0),
            (None, 46, 138.0),
        ],
    )


def test_explicit_weights_with_unreachable_budget(spark):
    plan_df = plan_mix(
        create_documents_df(spark, ROWS),
        MixConfig({"a": 5, None: 1}, share=2, max_repeats=4),
    )
    sampled_df = plan_df.filter("copies > 0").select("source", "copies").distinct()
    assert_same_rows(sampled_df, [("a", 4), (None, 4)])
    with pytest.raises(ValueError):
        MixConfig([1, -1])


def test_mix_contains_planned_number_of_unchanged_copies(spark):
    docs = create_documents_df(spark, [*ROWS, (105, "w " * 200_000, "")])
    copies_by_id = dict(plan_mix(docs).select("doc_id", "copies").collect())
    mixed_df = mix_sources(docs.repartition(3))
    assert mixed_df.columns == docs.columns
    assert_same_rows(
        mixed_df,
        [row for row in docs.collect() for _ in range(copies_by_id[row.doc_id])],
    )


def test_sampled_sizes_approximate_targets_on_large_corpus(spark):
    source_col = when(col("id") % 3 > 0, col("id") % 7).otherwise(0).cast("string")
    docs = spark.range(200_000).select(
        col("id").alias("doc_id"), source_col.alias("source")
    )
    plan_df = plan_mix(docs, size=1 + col("doc_id") % 50)
    assert plan_df.filter("copies NOT BETWEEN floor(rate) AND ceil(rate)").isEmpty()
    totals = (
        plan_df.groupBy("source", "target").agg(expr("sum(copies * size)")).collect()
    )
    assert all(
        sampled_size == pytest.approx(target, rel=0.03)
        for _, target, sampled_size in totals
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    assert mix_sources(create_documents_df(spark, rows)).isEmpty()


def test_source_mix_matches_reference_on_sample_corpus(spark, sample_folder):
    sizes = Counter()
    rows = read_sample_rows(sample_folder, "documents", "source", "text")
    for source, text in rows:
        sizes[source] += len(split_words(text))
    report_df = queries.source_mix(spark, sample_folder)
    targets = reference_targets(sizes)
    assert_same_rows(
        select_source_targets(report_df),
        [(s, sizes[s], float(targets[s])) for s in sizes],
    )
    assert report_df.filter("taken <= 3 * size").count() == len(rows)
