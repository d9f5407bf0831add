"""Extract the main text of web pages using per-host wrapper induction.

Every page contributes to the induction. Large hosts are hash-partitioned into cohorts that each
induce their own wrapper, so a task holds only one cohort in memory at a time. Template votes are
aggregated across the whole host before any text is dropped, so the pages are read twice.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_entries,
    nullif,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.html_tree import parse
from tillhouse.llm.repeats import _eager_shuffle_cleanup
from tillhouse.llm.workers import ship_library
from tillhouse.llm.wrapper import MIN_ARTICLES, extract_articles, count_template_votes
from tillhouse.operators.skew import join_parent
from tillhouse.sources.scratch import release, stage

COHORT_PAGES = 48

# A cohort with more HTML than this, or over twice the target page count, is processed in chunks.
# Each chunk has at least `MIN_ARTICLES` pages, and the host-level verdicts apply to all chunks.
COHORT_CHARS = 8 * 2**20

_EXTRACTED_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)
_VOTES_SCHEMA = pa.schema(
    {
        "cohort": pa.int64(),
        "host": pa.string(),
        "block": pa.int64(),
        "is_template": pa.bool_(),
        "n_pages": pa.int64(),
    }
)


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return each row's `page_id`, `url` and `text` (its article blocks, joined by spaces).

    The text is empty if `html` is null or empty, or the page has no article. A page whose `url`
    has no host is extracted from its markup alone. Duplicate rows are preserved, but duplicate
    articles vote only once. A block is treated as template if it is classified as such on most of
    the host's pages that contain it. The result is independent of the input partitioning.
    """
    ship_library(pages.sparkSession)
    page_id = col("page_id").cast("long")
    html = text_or_empty("html").alias("html")
    with_host = pages.select(page_id, "url", html, _url_host().alias("host"))
    large_hosts = stage(
        with_host.groupBy("host")
        .agg(ceil(count("*") / cohort_pages).alias("n_cohorts"))
        .where(col("n_cohorts") > 1)
    )
    salt = pmod(_page_digest(), coalesce("n_cohorts", lit(1)))
    cohort = xxhash64("host", when(isnull("host"), _page_digest()).otherwise(salt))
    with_cohort = join_parent(with_host, large_hosts, "host", "left").withColumn(
        "cohort", cohort
    )
    max_pages = 2 * cohort_pages
    with _eager_shuffle_cleanup(pages.sparkSession):
        voting_pages = _partition_by_cohort(with_cohort.where(isnotnull("host")))
        votes = stage(
            voting_pages.mapInArrow(
                partial(_compute_vote_batches, max_pages),
                from_arrow_schema(_VOTES_SCHEMA),
            )
        )
        overrides = _aggregate_host_votes(votes)
    release(votes)
    with_overrides = _partition_by_cohort(with_cohort.join(overrides, "cohort", "left"))
    return with_overrides.mapInArrow(
        partial(_extract_batches, max_pages), from_arrow_schema(_EXTRACTED_SCHEMA)
    )


def _url_host() -> Column:
    return nullif(
        lower(regexp_extract("url", r"//(?:[^/?#]*@)?([^/?#:]*)", 1)), lit("")
    )


def _page_digest() -> Column:
    return xxhash64("page_id", "url", "html")


def _partition_by_cohort(pages: DataFrame) -> DataFrame:
    return pages.repartition("cohort").sortWithinPartitions(
        "cohort", "host", _page_digest()
    )


def _aggregate_host_votes(votes: DataFrame) -> DataFrame:
    """Return, per `cohort`, the host-level `verdicts` for blocks where the cohort disagrees."""
    votes = votes.withColumn("key", xxhash64("host", "block"))
    margin = F.sum(when(col("is_template"), col("n_pages")).otherwise(-col("n_pages")))
    template_keys = stage(
        votes.groupBy("key").agg(margin.alias("lead")).where(col("lead") > 0)
    )
    host_verdict = isnotnull("lead")
    overrides = stage(
        join_parent(votes, template_keys, "key", "left")
        .where(col("is_template") != host_verdict)
        .groupBy("cohort")
        .agg(
            map_from_entries(collect_set(struct("block", host_verdict))).alias(
                "verdicts"
            )
        )
    )
    release(template_keys)
    return overrides


def _compute_vote_batches(
    max_pages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pages in _iter_cohorts(batches, max_pages):
        votes = count_template_votes([parse(page["html"]) for page in pages])
        if rows := [
            (pages[0]["cohort"], pages[0]["host"], *vote, n)
            for vote, n in votes.items()
        ]:
            yield pa.record_batch(list(zip(*rows)), schema=_VOTES_SCHEMA)


def _extract_batches(
    max_pages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pages in _iter_cohorts(batches, max_pages):
        page_ids, urls, htmls = zip(*map(itemgetter("page_id", "url", "html"), pages))
        texts = extract_articles(
            [parse(html) for html in htmls], dict(pages[0]["verdicts"] or ())
        )
        yield pa.record_batch([page_ids, urls, texts], schema=_EXTRACTED_SCHEMA)


def _iter_cohorts(
    batches: Iterator[pa.RecordBatch], max_pages: int
) -> Iterator[list[dict]]:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for _, cohort in groupby(rows, itemgetter("cohort", "host")):
        pages, n_chars = [], 0
        for page in cohort:
            pages.append(page)
            # Keep the last `MIN_ARTICLES` pages buffered so the final chunk is large enough.
            n_ready = len(pages) - MIN_ARTICLES
            if n_ready > 0:
                n_chars += len(pages[n_ready - 1]["html"])
            if n_ready >= MIN_ARTICLES and (
                n_ready >= max_pages or n_chars > COHORT_CHARS
            ):
                yield pages[:n_ready]
                pages, n_chars = pages[n_ready:], 0
        yield pages
