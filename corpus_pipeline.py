"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the full output of the previous stage. Intermediate results are materialized in
the shared scratch directory, so losing an executor recomputes at most part of one stage.

Null and empty texts fail the quality rules, and duplicate rows are reduced to one. Extra columns
pass through every stage, including their nulls. An empty input table produces no shards.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.insults import load_corpus_insults
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.quality import filter_by_policy
from tillhouse.llm.sharding import assign_shards, write_shards
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.tables import read_corpus_table
from tillhouse.sources.scratch import release, restage, scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the current quality policy, which also drops null and empty texts.

    Per-language insult terms are learned from the labeled documents in `sf_dir`.
    """
    return filter_by_policy(docs, insults=load_corpus_insults(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash group. Blank texts form one group."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents, strip benchmark passages from the rest and recompute `n_chars`.

    Rows with null text are kept with their original `n_chars`.
    """
    cleaned_df = decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return cleaned_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size.

    Null is treated as a separate source. Upsampled copies keep their original `doc_id`.
    """
    return mix_sources(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard_id`, `shard_bytes` and `shard_slot` to every row, regardless of its content."""
    return assign_shards(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("source_mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, write the shards and return their rows.

    If `output` is omitted, the shards go to a scratch path that lasts until the application exits.
    """
    *cleaning_stages, (_, shard_fn) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in cleaning_stages:
        docs = restage(stage_fn(spark, docs, sf_dir), docs)
    shards_df = write_shards(
        shard_fn(spark, docs, sf_dir), output or scratch_path(spark, "shards")
    )
    release(docs)
    return shards_df
