"""Compute corpus token statistics from an exact histogram of document token lengths.

A corpus of T tokens has at most about sqrt(2T) distinct lengths. It is tokenized once; totals,
quantiles and the tokens lost to any context limit are derived from the histogram's suffix sums.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, explode, lit, when, zeroifnull

from tillhouse.llm.columns import text_bytes
from tillhouse.llm.encoding import encoder_for, read_vocabulary
from tillhouse.llm.workers import ship_library
from tillhouse.operators.numbering import with_prefix_sums
from tillhouse.sources.scratch import stage


def token_lengths(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Return each row's `doc_id` and untruncated `n_tokens`, which is 0 for null or empty text."""
    ship_library(docs.sparkSession)
    vocabulary = read_vocabulary(vocabulary_path)

    @arrow_udf("long")
    def token_count_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(len, encoder_for(vocabulary).encode(texts)), pa.int64())

    return docs.select("doc_id", token_count_udf(text_bytes()).alias("n_tokens"))


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Return one row per distinct `n_tokens`, or none for empty input. Duplicate rows all count.

    - `n_docs`: number of documents of this length.
    - `docs_from`, `tokens_from`: document and token counts for documents of at least this length.
    - `total_docs`, `total_tokens`: document and token counts for the whole corpus.
    - `quantile`: fraction of documents of at most this length.
    - `truncated_tokens`: total token count if every document is truncated to this length.
    """
    counts = stage(lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")))
    length = col("n_tokens")
    n_docs = col("n_docs")
    total_docs, total_tokens = (
        lit(total).cast("long")
        for total in counts.agg(F.sum(n_docs), F.sum(length * n_docs)).first()
    )
    sum_cols = {"longer_docs": n_docs, "longer_tokens": length * n_docs}
    longer_docs, longer_tokens = map(col, sum_cols)
    return with_prefix_sums(counts, [length.desc()], sum_cols).select(
        length,
        n_docs,
        (longer_docs + n_docs).alias("docs_from"),
        (longer_tokens + length * n_docs).alias("tokens_from"),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
        ((total_docs - longer_docs) / total_docs).alias("quantile"),
        (total_tokens - longer_tokens + length * longer_docs).alias("truncated_tokens"),
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `docs_cut`, `tokens_kept` and `tokens_lost` when truncating to each `context_limit`."""
    limit = col("context_limit")
    is_truncated = col("n_tokens") > limit
    docs_truncated = zeroifnull(F.max(when(is_truncated, col("docs_from"))))
    tokens_lost = (
        zeroifnull(F.max(when(is_truncated, col("tokens_from"))))
        - limit * docs_truncated
    )
    exploded_limits = explode(lit(list(limits)).cast("array<long>"))
    return (
        histogram.withColumn("context_limit", exploded_limits)
        .groupBy(limit)
        .agg(
            docs_truncated.alias("docs_cut"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (`share`), return the smallest `n_tokens` with `quantile` >= `share`."""
    return (
        histogram.withColumn(
            "share", explode(lit(list(probabilities)).cast("array<double>"))
        )
        .filter(col("quantile") >= col("share"))
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
