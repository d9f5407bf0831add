"""Learn abusive words for each language from documents labelled toxic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    transform,
    xxhash64,
)

from tillhouse.llm.columns import let, text_or_empty
from tillhouse.llm.quality import INSULTS, WINDOW_WORDS
from tillhouse.llm.tables import has_corpus_table, read_corpus_table
from tillhouse.operators.keys import semi_join_batch
from tillhouse.sources.scratch import short_lived_scratch, stage

# Minimum count and fraction of toxic documents containing an insult, in at least one language.
MIN_DOCUMENTS, MIN_SHARE = 3, 0.02
# Across all languages, an insult's ratio of toxic to non-toxic documents must exceed this.
MIN_ODDS = 2


def load_corpus_insults(spark: SparkSession, folder: str) -> list[str]:
    """Return the default English insults, plus any learned from the folder's optional `labels`."""
    if not has_corpus_table(spark, folder, "labels"):
        return INSULTS
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    return sorted({*INSULTS, *learn_insults(docs, labels)})


def learn_insults(docs: DataFrame, labels: DataFrame) -> list[str]:
    """Return the lowercase words that distinguish documents whose `doc_id` is labelled `toxic`.

    Every labelled document is read in full, and a null `lang` is treated as a separate language.
    Null ids and labels are ignored; conflicting labels resolve to toxic. Duplicate documents count
    once toward the frequency thresholds. `MIN_SHARE` keeps the list from growing with the corpus.
    Documents are filtered using bitmaps of the labelled ids, which avoids shuffling the corpus.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    words = regexp_extract_all(lower(text_or_empty()), lit(r"\p{L}+"), 0)
    distinct_words = array_distinct(words)

    def filter_docs_by_label(condition: Column) -> DataFrame:
        texts = docs.select("doc_id", "lang", "text")
        return semi_join_batch(texts, stage(doc_labels.filter(condition)), "doc_id")

    with short_lived_scratch(docs.sparkSession):
        toxic_docs = stage(
            filter_docs_by_label(col("toxic")).select(
                "lang",
                let(words, _min_hash).alias("family"),
                distinct_words.alias("words"),
            )
        )
        candidates = stage(_frequent_words(toxic_docs))
        non_toxic_counts = (
            filter_docs_by_label(~col("toxic"))
            .select(explode(distinct_words).alias("word"))
            .join(candidates, "word", "left_semi")
            .groupBy("word")
            .agg(count("*").alias("n_harmless"))
        )
        exceeds_min_odds = col("n_toxic") > MIN_ODDS * coalesce("n_harmless", lit(0))
        insults = candidates.join(non_toxic_counts, "word", "left").filter(
            exceeds_min_odds
        )
        return sorted(row.word for row in insults.select("word").collect())


def _min_hash(words: Column) -> Column:
    """Return the MinHash of a text's word windows, which near-duplicates usually share."""
    hashes = transform(
        words, lambda _, i: xxhash64(F.slice(words, i + 1, WINDOW_WORDS))
    )
    return array_min(hashes)


def _frequent_words(toxic_docs: DataFrame) -> DataFrame:
    """Return each `word` frequent in any language, with its overall document count `n_toxic`."""
    n_families = count_distinct("family")
    totals = toxic_docs.groupBy(col("lang").alias("language")).agg(
        n_families.alias("total")
    )
    is_frequent = col("families") >= greatest(
        lit(MIN_DOCUMENTS), MIN_SHARE * col("total")
    )
    return (
        toxic_docs.select("lang", "family", explode("words").alias("word"))
        .groupBy("lang", "word")
        .agg(n_families.alias("families"), count("*").alias("n_toxic"))
        .join(stage(totals), col("lang").eqNullSafe(col("language")))
        .groupBy("word")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.max(is_frequent).alias("is_frequent"))
        .filter("is_frequent")
    )
