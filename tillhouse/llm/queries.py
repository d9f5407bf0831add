"""Reports that each run one operator on a full corpus folder with its production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tillhouse.llm import quality
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.insults import load_corpus_insults
from tillhouse.llm.mixing import plan_mix
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.sharding import assign_shards, write_shards
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.tables import read_corpus_table
from tillhouse.llm.token_counts import length_histogram, token_lengths
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.sources.scratch import scratch_path, stage

END_ID = 0


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return the token length histogram, with totals for each length used as a context limit."""
    return length_histogram(
        token_lengths(read_corpus_table(spark, folder, "documents"))
    )


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's stored metrics, failure bitmask and result under the current policy."""
    docs = read_corpus_table(spark, folder, "documents")
    ledger = stage(quality.build_ledger(docs, load_corpus_insults(spark, folder)))
    evaluated = quality.apply_policy(ledger).withColumn(
        "base_failed", quality.BASE_POLICY.failures() != 0
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = ["doc_id", *metric_cols, "base_failed", "kept"]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset and checksum."""
    output_path = scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, folder, "documents"), output_path, END_ID
    )
    stored = read_token_files(spark, output_path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled from each document, with its source's size and target."""
    plan = plan_mix(read_corpus_table(spark, folder, "documents"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and digest of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )


def shard_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as shards and read back each document's shard assignment."""
    assigned = assign_shards(read_corpus_table(spark, folder, "documents"))
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    stored = write_shards(assigned, scratch_path(spark, "shards"))
    return stored.select("doc_id", n_bytes, "shard_id", "shard_bytes")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages and return per-document counts and a digest of the remaining text."""
    return remove_repeats(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
