"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.building import create_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    with_edge_case_rows,
)
from tests.plans import only_scalable_plans
from tillhouse.sources.scratch import stage

RNG = Random(1)
ITEM = random_text(RNG, 20)
ARTICLE = random_text(RNG, 3000)
LONG = random_text(RNG, 500)
CLEAN_ROWS = [(n, random_text(RNG, 100), "web" if n < 50 else None) for n in range(60)]
INJECTED_ROWS = [
    (100, ARTICLE, "web"),
    (101, ARTICLE, None),
    (102, f"{ARTICLE} more", "web"),
    (103, f"{random_text(RNG, 30)} {ITEM}", "web"),
    (104, f"{LONG} {ITEM}", None),
    (105, "buy now " * 50, "web"),
    *((200 + n, text, "web") for n, text in enumerate(EDGE_CASE_TEXTS)),
]


def write_corpus(spark, folder, rows):
    create_documents_df(spark, rows).write.parquet(str(folder / "documents.parquet"))
    benchmark_df = create_dataframe(spark, "item_id long, text string", [(1, ITEM)])
    benchmark_df.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*CLEAN_ROWS, CLEAN_ROWS[0], *INJECTED_ROWS],
    )


def test_stages_produce_expected_output_and_match_full_run(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    input_columns, id_counts = docs.columns, []
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = stage(stage_fn(spark, docs, folder))
        id_counts.append(Counter(row.doc_id for row in docs.collect()))

    injected_ids_by_stage = ([100, 101, 102, 103, 104, 0], [100, 103, 104], [100, 104])
    assert id_counts[:3] == [
        Counter([*range(60), *remaining_ids]) for remaining_ids in injected_ids_by_stage
    ]
    assert id_counts[3] == id_counts[4] and {
        id_counts[3][n] for n in (*range(50, 60), 104)
    } == {3}
    assert {id_counts[3][n] for n in range(50)} == {0, 1}
    trimmed_row = docs.filter("doc_id = 104").first()
    assert (trimmed_row.text, trimmed_row.n_chars) == (f"{LONG} ", len(LONG) + 1)

    with only_scalable_plans(spark):
        shards_df = corpus_pipeline.run(spark, folder)
    assert_same_rows(shards_df, docs.select(shards_df.columns))


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, folder, name, step):
    rows = with_edge_case_rows([LONG, ARTICLE])
    output_rows = (
        step(spark, create_documents_df(spark, rows), folder)
        .select("doc_id", "text")
        .collect()
    )
    assert output_rows and set(output_rows) <= set(rows)


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
